"""Files of token ids in canonical length-limited Huffman codes, with checkpoints for parallel decoding.

A file set is a Parquet folder. Each row is a block of whole documents in
ascending order of their ids:

    start                  the ids of all documents before this block
    doc_ids, n_tokens      the block's documents and their numbers of ids
    bits                   the ids' codes, one after another, highest bit first
    checkpoints            the bit offset of every `STRIDE`th id
    code_lengths           one byte for each id of the vocabulary: its code's length, 0 if unused

Canonical codes follow from their lengths alone, so a block can be decoded
without any other file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcheck.llm.storage import keep
from fleetcheck.llm.word_ids import word_encoder

LONGEST_CODE = 20
STRIDE = 128


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most `longest` bits for ids with these counts (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(float)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(leaves))
        merged = merged[by_weight]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        found = int(is_leaf[:taken].sum())
        lengths[order[:found]] += 1
        taken = 2 * (taken - found)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids in code order, each id's code): codes ascend by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    # A code of length n takes 2^-n of the code space; the space before it is its code.
    space = np.uint64(1) << (np.uint64(32) - lengths[order].astype(np.uint64))
    codes[order] = (np.cumsum(space) - space) >> (np.uint64(32) - lengths[order].astype(np.uint64))
    return order, codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, padded to whole 32-bit words, and the bit offset of every `STRIDE`th id."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    words = np.zeros((int(ends[-1]) if len(ids) else 0) // 32 + 2, np.uint64)
    if len(ids):
        word = starts >> 5
        placed = codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.bitwise_or.reduceat(placed, first)
        words[word[first]] |= sums >> np.uint64(32)
        words[word[first] + 1] |= sums & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes(), starts[::STRIDE]


@lru_cache(maxsize=1)
def _decoding_table(code_lengths: bytes) -> np.ndarray:
    """The id whose code starts each pattern of as many bits as the longest code has."""
    lengths = np.frombuffer(code_lengths, np.uint8)
    order, _ = canonical_codes(lengths)
    deepest = int(lengths.max())
    table = np.repeat(order, 1 << (deepest - lengths[order].astype(np.int64)))
    return np.append(table, np.zeros((1 << deepest) - len(table), table.dtype)).astype(np.uint32)


def decode(bits: bytes, checkpoints: np.ndarray, n: int, lengths: np.ndarray) -> np.ndarray:
    """The block's `n` ids. All stretches between checkpoints are decoded side by side, by table lookup."""
    if not n:
        return np.zeros(0, np.uint32)
    deepest, table = int(lengths.max()), _decoding_table(lengths.astype(np.uint8).tobytes())
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    last = n - STRIDE * (len(at) - 1)
    for k in range(STRIDE):
        if k == last:
            at = at[:-1]
        found = table[(pairs[at >> 5] >> (64 - deepest - (at & 31)).astype(np.uint64)).astype(np.int64)
                      & ((1 << deepest) - 1)]
        out[k, :len(at)] = found
        at = at + lengths[found]
    return out.T.ravel()[:n]


def _tokenise(docs: DataFrame, tokenizer: str, end_id: int, block_ids: int) -> DataFrame:
    """Blocks of whole documents with their raw ids; parts and the blocks in them ascend by doc_id.

    The last row of a part has no documents but the number of each id in the part.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = word_encoder(definition.value), 0, TaskContext.get().partitionId()
        doc_ids, ids, size, id_type, total = [], [], 0, None, np.zeros(0, np.int64)
        names = ["part", "before", "doc_ids", "n_tokens", "planes", "used", "times"]

        def row() -> pa.RecordBatch:
            nonlocal total
            counts = np.bincount(np.concatenate(ids), minlength=len(total))
            counts[:len(total)] += total
            total = counts
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([doc_ids], pa.list_(id_type)),
                 pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                 pa.array([np.concatenate(ids).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary()),
                 pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.list_(pa.int64()))], names=names)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= block_ids:
                    yield row()
                    doc_ids, ids, size, before = [], [], 0, before + size
        if ids:
            yield row()
        if id_type is not None:
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before]), pa.nulls(1, pa.list_(id_type)), pa.nulls(1, pa.list_(pa.int64())),
                 pa.nulls(1, pa.binary()), pa.array([used]), pa.array([total[used]])], names=names)

    ordered = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    return ordered.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key").mapInArrow(
        blocks, f"part int, before long, doc_ids array<{kind}>, n_tokens array<long>, planes binary, "
                "used array<long>, times array<long>")


def _ids(planes: bytes) -> np.ndarray:
    """Ids from their four byte planes (the planes compress better than whole ids)."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      block_ids: int = 500_000) -> None:
    """Tokenise whole texts, end each with `end_id`, and write them to the new folder `path`.

    Documents are in ascending order of doc_id (null first), rows that share an
    id in the order of a hash of their text. A null text counts as empty. Codes
    come from the counts of all ids of the table.
    """
    tokenised = keep(_tokenise(docs, tokenizer, end_id, block_ids))
    blocks = tokenised.where("planes IS NOT NULL").drop("used", "times")
    # One row for each id of the vocabulary.
    rows = tokenised.where("planes IS NULL").select(F.inline(F.arrays_zip("used", "times"))).toDF("id", "n").groupBy(
        "id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max((r.id for r in rows), default=0), np.int64)
    counts[[r.id for r in rows]] = [r.n for r in rows]
    lengths = code_lengths(counts)

    # One row for each part that the sort made.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths)[1]
        for batch in batches:
            packed = [encode(_ids(p.as_py()), lengths, codes) for p in batch["planes"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("start", "doc_ids", "n_tokens")),
                 pa.array([bits for bits, _ in packed], pa.binary()),
                 pa.array([at for _, at in packed], pa.list_(pa.int64())),
                 pa.array([lengths.tobytes()] * len(packed), pa.binary())],
                names=["start", "doc_ids", "n_tokens", "bits", "checkpoints", "code_lengths"])

    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("first") + F.col("before")).alias("start"), "doc_ids", "n_tokens", "planes")
    kind = blocks.schema["doc_ids"].dataType.simpleString()
    placed.mapInArrow(pack, f"start long, doc_ids {kind}, n_tokens array<long>, bits binary, "
                            "checkpoints array<long>, code_lengths binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start, n_tokens, ids_crc32 and ids.

    `start` counts the ids of all documents before this one; `ids` is binary,
    little-endian unsigned 32-bit integers, and `ids_crc32` its CRC-32.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], np.int64)
                ids = decode(row["bits"], np.array(row["checkpoints"]), int(sizes.sum()),
                             np.frombuffer(row["code_lengths"], np.uint8)).astype("<u4")
                ends = np.cumsum(sizes)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(row["start"] + ends - sizes), pa.array(sizes),
                     pa.array(list(map(crc32, texts)), pa.int64()), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.mapInArrow(
        unpack, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, ids binary")
