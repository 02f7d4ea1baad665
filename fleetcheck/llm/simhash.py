"""Near-duplicate documents by SimHash fingerprints and bit-sliced distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.llm.components import connected_components
from fleetcheck.llm.storage import keep

_HASHES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's 64-bit SimHash.

    Words are separated by ASCII white space, with A-Z in lower case. Every run
    of `shingle` words, repeats included, is hashed with XXH64 (seed 42); a
    shorter text is one run. A bit is set if over half of the hashes set it. A
    text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    runs = max(1, len(words) - shingle + 1)
    first, last = starts[:runs].tolist(), (starts[min(shingle, len(words)):][:runs] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, _HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            first[at:at + _HASHES_AT_ONCE], last[at:at + _HASHES_AT_ONCE], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes())


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit: bit i of row b is bit b of values[i], packed into 64-bit words."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    packed = np.packbits(np.pad(bits, ((0, -len(values) % 64), (0, 0))), axis=0, bitorder="little")
    return np.ascontiguousarray(packed.T).view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int, skipped: np.ndarray) -> np.ndarray:
    """Bit i of row q is set if queries[q] differs from value i of `planes` in at most `radius` bits.

    Pairs whose bit is set in `skipped` don't count.

    Each plane's differences are added to all distances at once: bit k of every
    distance lies in counters[k], and the carry moves up with bitwise
    operations. Once a distance exceeds the radius it stays marked in `over`,
    and the block is left as soon as all of its distances are.
    """
    masks = np.where(np.unpackbits(queries.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1) > 0,
                     ~np.uint64(0), np.uint64(0))
    width = (radius + 1).bit_length()
    # Counting starts so that the distance radius + 1 carries out of the top counter.
    start = (1 << width) - (radius + 1)
    shape = (len(queries), planes.shape[1])
    counters = [np.full(shape, ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(width)]
    over = skipped.copy()
    for b, plane in enumerate(planes):
        carry = masks[:, b, None] ^ plane
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if b % 8 == 7 and (over == ~np.uint64(0)).all():
            break
    return ~over


def _bucket_links(values: np.ndarray, left: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (value, another value of its component) that connect a bucket's near values.

    Only pairs with an end in `left` are compared, and each component gets a
    star of links in place of all of its pairs.
    """
    values = np.concatenate([values[left], values[~left]])
    n = len(values)
    planes, root = bit_planes(values), np.arange(n)
    lanes = np.arange(64 * planes.shape[1])
    step = max(1, 2_000_000 // len(lanes))
    for at in range(0, int(left.sum()), step):
        rows = np.arange(at, min(at + step, int(left.sum())))
        skipped = np.packbits((lanes <= rows[:, None]) | (lanes >= n), axis=1, bitorder="little")
        near = within_radius(values[rows], planes, radius, skipped.view(np.uint64))
        for k in np.flatnonzero(near.any(axis=1)):
            hits = np.flatnonzero(np.unpackbits(near[k].view(np.uint8), bitorder="little"))
            roots = np.unique(root[np.append(hits, rows[k])])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return [(int(values[i]), int(values[root[i]])) for i in np.flatnonzero(root != np.arange(n))]


def near_links(fingerprints: DataFrame, radius: int = 4, bucket_rows: int = 16_384) -> DataFrame:
    """Links (a, b) that connect all distinct values of `fingerprints(value)` at most `radius` bits apart.

    Of radius + 2 bit ranges two such values agree in at least two, so values
    meet in one bucket for each pair of ranges. A bucket of over `bucket_rows`
    values is dealt into parts, and every two parts meet in a task of their own.
    """
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    ranges = [F.shiftrightunsigned(F.shiftleft("value", a), 64 - b + a) for a, b in pairwise(edges)]
    keys = F.array(*(F.struct(F.lit(n).alias("pair"), one.alias("one"), other.alias("other"))
                     for n, (one, other) in enumerate(combinations(ranges, 2))))
    keyed = fingerprints.select("value", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    dealt = keyed.join(sizes, "key").select("key", "value", part.alias("part"), "parts").select(
        "key", "value", "part",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        F.struct("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).alias("bucket"),
        "value", (F.col("part") <= F.col("other")).alias("left"))
    dealt = dealt.select(F.xxhash64("bucket").alias("bucket"), "value", "left")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "value", "left")]
                rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns, strict=True)]
            if rest is None or not len(rest[0]):
                continue
            cuts = np.flatnonzero(np.diff(rest[0])) + 1
            ends = [*cuts.tolist()] + ([len(rest[0])] if batch is None else [])
            links, start = [], 0
            for end in ends:
                if end - start > 1:
                    links += _bucket_links(rest[1][start:end].view(np.uint64), rest[2][start:end], radius)
                start = end
            rest = [x[start:] for x in rest]
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Every document with its fingerprint and the component of near-duplicates it belongs to.

    Returns doc_id, text_key (a hash of the text, which tells apart rows that
    share an id), fingerprint (long), component (its smallest fingerprint) and component_id: the smallest doc_id that
    can be reached over fingerprints at most `radius` bits apart, and null if no
    reachable row has an id. Null and empty texts have fingerprint 0 and link
    like any other.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))],
                names=["doc_id", "text_key", "fingerprint"])

    signed = keep(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long"))
    values = keep(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(values.select(F.col("fingerprint").alias("value")), radius))
    grouped = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return signed.join(grouped.join(smallest, "root").select(
        "fingerprint", F.col("root").alias("component"), "component_id"), "fingerprint")


def one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest doc_id stays.

    Of rows that share this id, the one with the smallest text hash stays; a
    component without any id keeps its row with the smallest text hash.
    """
    groups = near_duplicates(docs, shingle, radius)
    # As text an id is never null, so the join and the last step deal rows by the same two columns, and texts move once.
    stays = keep(groups.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("row")).select(
        F.to_json(F.struct("row.doc_id")).alias("id_key"), "row.text_key"))
    rows = docs.select(F.struct("*").alias("doc"), F.to_json(F.struct("doc_id")).alias("id_key"), F.xxhash64("text").alias("text_key"))
    return rows.join(stays, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"]).select("doc.*")
