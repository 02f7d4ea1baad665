"""Secrets in texts: fixed patterns, and values in credential contexts that are hard to guess."""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: A credential's name, what joins it to a value, and the value. The name may end a longer one, as in db_password
#: or dbPassword; the short names need a border before them, because they also end common words.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?"""
    r"""|(?-i:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))(?:pass|login))["']?\s{0,4}(?::=|=>|[:=]|\bis\b)\s{0,4}"""
    r"""(?:"([^\s"]{8,})"|'([^\s']{8,})'|`([^\s`]{8,})`|["'`]?([^\s"'`<>,;]{8,}))""", re.IGNORECASE | re.ASCII)
#: What may follow a value without being part of it: closing brackets, and further fields of a web address.
_AFTER = re.compile(r"[)\]}]*(?:&[\w.-]+=.*)?", re.ASCII)

_DATE = re.compile(
    r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_LEET = str.maketrans("013457@$", "oieastas")
_LONGEST_WORD = 24


def word_ranks(vocabulary: str) -> dict[str, int]:
    """Words of a tokenizer definition in the order in which its training met them, most common first."""
    ids = json.loads(vocabulary)["model"]["vocab"]
    words = (w.removesuffix("</w>") for w in sorted(ids, key=ids.get) if w.endswith("</w>"))
    return {w: rank for rank, w in enumerate(dict.fromkeys(w for w in words if len(w) > 2 and w.isalpha()), 1)}


def _neighbours() -> set[str]:
    """Pairs of characters that follow each other on a keyboard row or in the alphabet, either way."""
    return {pair for row in _KEY_ROWS for a, b in zip(row, row[1:], strict=False) for pair in (a + b, b + a)}


_WALKS = _neighbours()


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Bits needed to guess a value: the cheapest way to split it into guessable spans.

    A span is a common word (also with capitals or digits for letters), a date,
    a repetition, a walk over neighbouring keys, or characters tried one by one.
    """
    n, lower = len(value), value.lower()
    plain = lower.translate(_LEET)
    alphabet = sum(size for pattern, size in (("[a-z]", 26), ("[A-Z]", 26), (r"\d", 10), (r"[^A-Za-z\d]", 33))
                   if re.search(pattern, value))
    each = math.log2(alphabet or 1)
    spans: dict[int, list[tuple[int, float]]] = {}
    # Long walks and repetitions are taken up near their start alone, so that a very long value has few spans.
    walk = repeated = repeated_until = 0
    for start in range(n):
        if date := _DATE.match(value, start):
            spans.setdefault(date.end(), []).append((start, 15.0 if len(date[0]) > 4 else 7.0))
        if start and lower[start - 1:start + 1] not in _WALKS:
            walk = start
        end = start + 1
        while start - walk < _LONGEST_WORD and end < n and lower[end - 1:end + 1] in _WALKS:
            end += 1
            if end - start > 2:
                spans.setdefault(end, []).append((start, 7 + math.log2(end - start)))
        if start >= repeated_until:
            repeated = start
        if start - repeated < _LONGEST_WORD and (repeat := _REPEAT.match(value, start)) and len(repeat[0]) > 2:
            repeated_until = max(repeated_until, repeat.end())
            once = min(len(repeat[1]) * each, guess_bits(repeat[1], ranks) if len(repeat[1]) > 1 else each)
            spans.setdefault(repeat.end(), []).append((start, once + math.log2(len(repeat[0]) / len(repeat[1]))))
    best = [0.0] * (n + 1)
    for end in range(1, n + 1):
        best[end] = best[end - 1] + each
        for start, bits in spans.get(end, ()):
            best[end] = min(best[end], best[start] + bits + 1)
        for start in range(max(0, end - _LONGEST_WORD), end - 2):
            rank = ranks.get(lower[start:end]) or 2 * ranks.get(plain[start:end], 0)
            if rank:
                capitals = value[start:end] != lower[start:end]
                best[end] = min(best[end], best[start] + math.log2(rank + 1) + capitals + 1)
    return best[n]


def secret_spans(text: str | None, ranks: dict[str, int], least_bits: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start; offsets count code points.

    `assign` is a value of 8 or more characters assigned to a credential's name,
    `access` an access key of 16 or more, `hex` 32 or more hexadecimal digits,
    and `strong` a value in a credential context that none of those covers whole
    and that takes at least `least_bits` bits to guess. A value in quotes ends
    with them, any other at white space, a quote, a comma or a semicolon.
    """
    text = text or ""
    base = [[("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8],
            [("access", *m.span()) for m in _ACCESS_KEY.finditer(text)], [("hex", *m.span()) for m in _HEX.finditer(text)]]
    found = [span for spans in base for span in spans]
    starts = [[a for _, a, _ in spans] for spans in base]
    for m in _CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        # Spans of one kind don't overlap, so only the last one that starts before the value can cover it.
        before = [spans[i - 1][2] for spans, own in zip(base, starts, strict=True) if (i := bisect_right(own, start))]
        known = any(start < b and (b >= end or _AFTER.fullmatch(text, b, end)) for b in before)
        if not known and guess_bits(text[start:end], ranks) >= least_bits:
            found.append(("strong", start, end))
    kinds = ("assign", "access", "hex", "strong")
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def find_secrets(docs: DataFrame, vocabulary: str, least_bits: float = 45.0) -> DataFrame:
    """Every document's secrets: doc_id and `spans`, an array of (kind, start, end) as in `secret_spans`.

    `vocabulary` is a public tokenizer's definition, whose words serve as the
    list of common words. A null or empty text has no spans; every row is
    scanned on its own.
    """
    words = docs.sparkSession.sparkContext.broadcast(word_ranks(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True))
                      for s in secret_spans(t.as_py(), words.value, least_bits)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, span)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")
