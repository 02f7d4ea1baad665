"""Words that occur together more often than alone, by counters of what follows each prefix."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcheck.llm.storage import keep

_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ")
_BLOCK_BYTES = 16_000_000
#: Size of the bit filter that tells which phrases may be frequent.
_FILTER_BITS = 24
#: Counters of common prefixes are split by the next word: that of the empty prefix holds every word there is.
_PARTS = 256
#: Words that make up over this share of a language are common, so there are less than 10,000 of them.
_COMMON = 0.0001
#: `next` holds the next words, joined by spaces.
_STRIPE = "lang string, prefix string, part int, next string, n array<int>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, texts) with all ends of pieces as line feeds; long texts are cut where a piece ends."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            data = (text.as_py() or "").encode().lower().translate(_PLAIN)
            start = 0
            while len(data) - start > _BLOCK_BYTES and (end := data.find(b"\n", start + _BLOCK_BYTES)) > 0:
                yield lang, data[start:end]
                start = end
            held.setdefault(lang, []).append(data[start:])
            size += len(data) - start
            if size > _BLOCK_BYTES:
                yield from ((name, b"\n".join(texts)) for name, texts in held.items())
                held, size = {}, 0
    yield from ((name, b"\n".join(texts)) for name, texts in held.items())


def _numbered(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """The different words of a block, and the word number at every place, -1 where a piece ends."""
    tokens = pa.array([data.replace(b"\n", b" \n ")], pa.large_binary())
    coded = pc.split_pattern(tokens, b" ").flatten().dictionary_encode()
    words, places = coded.dictionary.cast(pa.binary()).cast(pa.string()), coded.indices.to_numpy().astype(np.int64)
    places = places[~pc.equal(words, "").to_numpy(zero_copy_only=False)[places]]
    return words, np.where(pc.equal(words, "\n").to_numpy(zero_copy_only=False)[places], -1, places)


def _stripes(lang: str, words: pa.Array, hashes: np.ndarray, common: np.ndarray, prefix: list[np.ndarray],
             following: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Counters of next words, one row for each prefix and part; the prefixes come in sorted order."""
    part = np.where(np.logical_and.reduce([common[word] for word in prefix], initial=True), hashes[following] % _PARTS, 0)
    new = np.zeros(len(following), bool)
    for column in prefix:
        new[1:] |= column[1:] != column[:-1]
    order = np.lexsort((part, np.cumsum(new)))
    new, part = new.cumsum()[order], part[order]
    starts = np.flatnonzero(np.r_[True, (new[1:] != new[:-1]) | (part[1:] != part[:-1])][:len(order)])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    rows = order[starts]
    texts = [words.take(pa.array(column[rows])) for column in prefix]
    joined = pc.binary_join_element_wise(*texts, " ") if texts else pa.array([""] * len(rows))
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(rows), pa.string()), joined, pa.array(part[starts], pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(offsets, words.take(pa.array(following[order]))), " "),
        pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int32()))],
        names=["lang", "prefix", "part", "next", "n"])


def count_block(lang: str, data: bytes, shortest: int, longest: int, frequent: np.ndarray | None,
                common: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counters for all phrases of `shortest` to `longest` words in a block of texts.

    `frequent` has a set bit for each phrase of `shortest` - 1 words that may be
    frequent; phrases that hold any other can't be frequent and are left out.
    `common` has one for each common word.
    """
    words, places = _numbered(data)
    hashes = np.fromiter((crc32(word.encode()) for word in words.to_pylist()), np.int64, len(words))
    alive, number = places >= 0, places
    is_common = np.zeros(len(words), bool) if common is None else common[(hashes + crc32(lang.encode())) % len(common)]
    if frequent is not None:
        bits = hashes[places] + crc32(lang.encode())
        if shortest > 2:
            bits = 31 * bits[:-1] + hashes[places[1:]]
        known = frequent[bits % len(frequent)]
    for length in range(1, longest + 1):
        if length > 1:
            alive = alive[:-1] & (places[length - 1:] >= 0)
            number = number[:len(alive)] * len(words) + places[length - 1:]
        if frequent is not None and length >= shortest - 1:
            alive = alive & known[length - shortest + 1:][:len(alive)]
        at = np.flatnonzero(alive)
        _, first, inverse, counts = np.unique(number[at], return_index=True, return_inverse=True, return_counts=True)
        if length >= shortest and len(at):
            first = at[first]
            yield _stripes(lang, words, hashes, is_common, [places[first + i] for i in range(length - 1)],
                           places[first + length - 1], counts)
        number = np.zeros(len(alive), np.int64)
        number[at] = inverse


def _merged(docs: DataFrame, shortest: int, longest: int, *known: Broadcast) -> DataFrame:
    """Rows (lang, prefix, next, n): the entries of all blocks' counters, added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, common = (np.unpackbits(bits.value).astype(bool) for bits in known) if known else (None, None)
        for lang, data in _blocks(batches):
            yield from count_block(lang, data, shortest, longest, frequent, common)

    # Dealt by prefix and part, the counters are merged without another shuffle.
    stripes = docs.mapInArrow(count, _STRIPE).repartition("lang", "prefix", "part")
    return stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip(F.split("next", " ").alias("next"), "n"))).groupBy(
        "lang", "prefix", "part", "next").agg(F.sum("n").alias("n"))


def _filter(frequent: DataFrame) -> Broadcast:
    """A bit for each phrase of one or two words in `frequent`; its size is fixed."""
    crc = F.crc32(F.encode("lang", "utf-8"))
    first = F.when(F.col("prefix") == "", F.lit(None)).otherwise(F.crc32(F.encode("prefix", "utf-8")))
    following = F.crc32(F.encode("next", "utf-8"))
    bit = F.pmod(F.coalesce(31 * (first + crc) + following, following + crc), F.lit(1 << _FILTER_BITS))
    bits = np.zeros(1 << _FILTER_BITS, bool)
    for batch in frequent.select(bit.alias("bit")).distinct().toArrow().to_batches():
        bits[batch["bit"].to_numpy()] = True
    return frequent.sparkSession.sparkContext.broadcast(np.packbits(bits))


def _phrase() -> Column:
    return F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, phrase, words, n) that occur at least `least` times, and all words' number (lang, total).

    Three passes count words, pairs, and longer phrases. Each leaves out what
    holds a part that the pass before found to be rare. The filter for that has
    a fixed size; when it is full, more is counted and the result is the same.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = keep(_merged(texts, 1, 1))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = _filter(words.join(totals, "lang").where(F.col("n") >= _COMMON * F.col("total")))
    found = [words.where(F.col("n") >= least)]
    for shortest, most in [(2, min(2, longest)), (3, longest)]:
        if most >= shortest:
            found.append(keep(_merged(texts, shortest, most, _filter(found[-1]), common).where(F.col("n") >= least)))
    phrases = reduce(DataFrame.union, found).select("lang", _phrase().alias("phrase"), "n")
    return phrases.withColumn("words", F.size(F.split("phrase", " "))), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, percent: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language whose parts occur together more often than by chance.

    Texts are put in lower case (A-Z) and cut into pieces at .,;:!? and line
    ends; words are what spaces and tabs separate. A phrase has 2 to `longest`
    words of a piece and occurs `a` >= `least` times. Each cut into two parts,
    which occur l and r times, gives the score floor(1000 * a * n / (l * r)) with
    the language's n words; the lowest counts, ties going to the earliest cut. A
    phrase is left out if a longer one holds it and occurs at least `percent` %
    as often. Columns: lang (null: `und`), rank, phrase, a, l, r, n, score, in
    order of score, a and phrase.

    Null and empty texts have no words; repeated rows count each time; without
    frequent phrases the result is empty. Numbers are exact while 1000 * a * n
    has at most 38 digits.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    phrases = keep(phrases)
    candidates = phrases.where("words > 1")
    # A longer phrase is never more frequent than those it holds, so one more word on either side decides.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    covered = candidates.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))
    kept = candidates.join(keep(covered), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("n")))
    cuts = keep(kept.select("lang", "phrase", F.col("n").alias("a"), F.expr("explode(sequence(1, words - 1))").alias("k"), "words").select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest")))
    of_first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    of_rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    parts = keep(cuts.join(of_first, ["lang", "first"])).join(of_rest, ["lang", "rest"]).join(
        totals.withColumnRenamed("total", "n"), "lang")
    score = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div "
                   "(cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = parts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
