"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.llm.storage import keep

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256))

_HITS = "array<struct<start:int,end:int,items:array<string>>>"


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of letters A-Z (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WordPatterns:
    """Wu-Manber tables over word sequences.

    `items` are (item id, words); each run of `window` words of an item is a
    pattern, and a shorter item is one pattern. The shift table tells how far
    the search may jump after a pair of words; a jump of 0 leads to the bucket
    of patterns whose searched part ends in that pair, and those are compared
    word by word. Patterns shorter than `window` have tables of their own, so
    they don't shorten the jumps of the long ones.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        patterns: dict[tuple[bytes, ...], set] = defaultdict(set)
        for item, words in items:
            for i in range(max(1, len(words) - window + 1)) if words else ():
                patterns[tuple(words[i:i + window])].add(item)
        full = {p: ids for p, ids in patterns.items() if len(p) == window}
        short = {p: ids for p, ids in patterns.items() if len(p) < window}
        self._tables = [self._table(group) for group in (full, short) if group]

    @staticmethod
    def _table(patterns: dict) -> tuple[int, int, dict, dict]:
        length = min(map(len, patterns))
        block = min(2, length)
        shifts: dict[tuple[bytes, ...], int] = {}
        buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, ids in patterns.items():
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                shifts[key] = min(shifts.get(key, length), length - end)
            buckets[pattern[length - block:length]].append((pattern, ids))
        return length, block, shifts, buckets

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, item ids) of every occurrence of a pattern."""
        for length, block, shifts, buckets in self._tables:
            end, jump, n = length, length - block + 1, len(words)
            while end <= n:
                key = tuple(words[end - block:end])
                shift = shifts.get(key, jump)
                if shift:
                    end += shift
                    continue
                start = end - length
                for pattern, ids in buckets[key]:
                    if tuple(words[start:start + len(pattern)]) == pattern:
                        yield start, start + len(pattern), ids
                end += 1


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> list[DataFrame]:
    """The benchmark's distinct rows, dealt by hash into parts of about `block_bytes` of text."""
    rows = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).where(
        "text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // block_bytes
    return [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k) for k in range(parts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  block_bytes: int = 4_000_000) -> DataFrame:
    """Each document with the benchmark passages that it holds.

    Returns every column of `docs` in a struct `doc`, the number of its words
    `n_words`, and `hits`: an array of (start, end, items) in words, one for
    each occurrence of `window` consecutive words of an item (the whole item if
    it is shorter).

    The benchmark is broadcast in parts of about `block_bytes` of text; every
    part is searched for in all documents, and the documents never shuffle. A
    null or empty text has no words and no hits. Repeated benchmark rows count
    once. An item without an id marks words but isn't named in `items`. With an
    empty benchmark nothing is hit.
    """
    found = docs.select(F.struct("*").alias("doc"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(_HITS).alias("hits"))
    schema = found.schema
    for k, block in enumerate(_blocks(benchmark, item_col, item_text_col, block_bytes)):
        items = docs.sparkSession.sparkContext.broadcast(
            [(None if r.item is None else str(r.item), r.text) for r in block.collect()])

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            patterns = WordPatterns([(i, words_of(t)) for i, t in items.value], window)
            for batch in batches:
                n_words, hits = [], []
                for text, before in zip(batch["doc"].field(text_col), batch["hits"], strict=True):
                    words = words_of(text.as_py())
                    n_words.append(len(words))
                    hits.append(before.as_py() + [
                        {"start": a, "end": b, "items": sorted(ids - {None})}
                        for a, b, ids in patterns.find(words)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"], pa.array(n_words, pa.int64()),
                     pa.array(hits, batch.schema.field("hits").type)],
                    names=["doc", "n_words", "hits"])

        found = (keep(found) if k else found).mapInArrow(search, schema)
    return found


def _digest(hits: pd.Series) -> pd.DataFrame:
    rows = []
    for found in hits:
        covered, n_hit = 0, 0
        for start, end in sorted((h["start"], h["end"]) for h in found):
            n_hit += max(0, end - max(start, covered))
            covered = max(covered, end)
        items = sorted({i for h in found for i in h["items"]})
        rows.append((n_hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_hit", "n_items", "items_sha256"])


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items they come from.

    `items_sha256` is the SHA-256 of the items' ids, sorted as text and joined
    by commas. Rows with equal ids are reported row by row.
    """
    found = find_passages(docs, benchmark, **options)
    digest = F.pandas_udf(_digest, "n_hit long, n_items long, items_sha256 string")
    return found.select("doc.doc_id", "n_words", digest("hits").alias("r")).select(
        "doc_id", "n_words", "r.*", (F.col("r.n_hit") > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    return find_passages(docs, benchmark, **options).where(F.size("hits") == 0).select("doc.*")
