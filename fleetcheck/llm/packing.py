"""Pack tokenised documents into sequences of a fixed length with few gaps."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcheck.llm.storage import keep
from fleetcheck.llm.word_ids import word_encoder

_PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"
#: Pieces of one length are numbered in parts of about so many.
_PART_ROWS = 100_000
#: More than the pieces that can have one length.
_RANKS = 2**48


def non_negative_least_squares(columns: np.ndarray, weights: np.ndarray, wanted: np.ndarray,
                               steps: int = 400) -> np.ndarray:
    """x >= 0 that nearly minimises the weighted squares of A x - wanted.

    `columns[j]` lists the rows in which column j of A has a one (a row listed
    twice counts two, row -1 is none). Solved by accelerated projected gradients.
    """
    rows = len(wanted)
    used = columns >= 0
    at = np.where(used, columns, rows)
    squared = np.append(weights ** 2, 0.0)

    def product(x: np.ndarray) -> np.ndarray:
        return np.bincount(at.ravel(), np.repeat(x, at.shape[1]), rows + 1)

    def transposed(y: np.ndarray) -> np.ndarray:
        return (y * squared)[at].sum(axis=1)

    probe = np.ones(len(columns))
    for _ in range(20):
        probe = transposed(product(probe))
        size = np.linalg.norm(probe)
        probe /= size
    goal = np.append(wanted, 0.0)
    x = y = np.zeros(len(columns))
    t = 1.0
    for _ in range(steps):
        moved = np.maximum(0, y - transposed(product(y) - goal) / (1.05 * size))
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = moved + (t - 1) / t_next * (moved - x)
        x, t = moved, t_next
    return x


def plan_sequences(histogram: dict[int, int], capacity: int, bins: int = 128) -> list[tuple[int, list[int]]]:
    """How to fill sequences: (repeats, lengths in one sequence), using every piece of the histogram once.

    Lengths are grouped into `bins` ranges. Patterns of two or three pieces that
    fill a sequence get repeat counts by non-negative least squares against the
    histogram, rounded down. What remains goes, longest first, into the
    fullest sequence with room for it. The plan's size depends on the number of
    different lengths alone, not on the number of documents.
    """
    left = {n: c for n, c in histogram.items() if c}
    plan: list[tuple[int, list[int]]] = []
    if capacity in left:
        plan.append((left.pop(capacity), [capacity]))
    width = -(-capacity // bins)
    by_bin: dict[int, list[int]] = {}
    sizes = sorted(left)
    for n in sizes:
        by_bin.setdefault((n - 1) // width, []).append(n)
    groups: list[tuple[int, list[int]]] = []
    patterns = []
    for pair in combinations_with_replacement(sorted(by_bin), 2):
        top = [(b + 1) * width for b in pair]
        room = capacity - sum(top)
        if 0 <= room < 2 * width:
            patterns.append((*pair, -1))
        third = room // width - 1
        if pair[1] <= third and third in by_bin:
            patterns.append((*pair, third))
    if patterns:
        index = {b: i for i, b in enumerate(sorted(by_bin))}
        wanted = np.array([sum(left[n] for n in by_bin[b]) for b in index], float)
        columns = np.array([[index.get(b, -1) for b in p] for p in patterns])
        # Long pieces are the hard ones to place later, so they weigh more.
        weights = np.array([(b + 1) / bins for b in index])
        repeats = np.floor(non_negative_least_squares(columns, weights, wanted) + 1e-6).astype(int)
        for j in np.argsort(-repeats, kind="stable"):
            todo = int(repeats[j])
            ranges = [b for b in patterns[j] if b >= 0]
            while todo > 0:
                taken: list[int] = []
                for b in ranges[:0:-1]:
                    taken += [n for n in by_bin[b] if left[n] > taken.count(n)][-1:]
                # The last piece is the longest that still fits, whatever its range.
                room = capacity - sum(taken)
                taken += [n for n in sizes[:bisect_right(sizes, room)] if left[n] > taken.count(n)][-1:]
                if len(taken) < len(ranges):
                    break
                run = min(todo, *(left[n] // taken.count(n) for n in taken))
                for n in taken:
                    left[n] -= run
                groups.append((run, taken))
                todo -= run
    return plan + _best_fit(groups, left, capacity)


def _best_fit(groups: list[tuple[int, list[int]]], left: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Add the remaining pieces to groups of equal sequences, longest pieces first, fullest group first."""
    opened = sorted((capacity - sum(lengths), i) for i, (_, lengths) in enumerate(groups))
    groups = list(groups)
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        todo = left[length]
        while todo:
            k = bisect_left(opened, (length, -1))
            if k == len(opened):
                each = capacity // length
                for count, size in ((todo // each, each), (1, todo % each)):
                    if count and size:
                        groups.append((count, [length] * size))
                        insort(opened, (capacity - length * size, len(groups) - 1))
                break
            room, i = opened.pop(k)
            count, lengths = groups[i]
            size = min(room // length, max(1, todo // count))
            run = min(count, todo // size)
            groups[i] = (run, lengths + [length] * size)
            insort(opened, (room - length * size, i))
            if run < count:
                groups.append((count - run, lengths))
                insort(opened, (room, len(groups) - 1))
            todo -= run * size
    return groups


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, append `end_id`, and cut documents longer than `capacity` ids.

    One row per piece: doc_id, piece, start, length and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers. A null text counts as empty.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, at // capacity, at, min(capacity, len(ids) - at),
                          crc32(ids[at:at + capacity])) for at in range(0, len(ids), capacity)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES.format(id=kind))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` tokens.

    Returns the pieces of `cut_documents` with sequence_id and offset; each
    sequence is filled from offset 0 without gaps. Only the histogram of lengths
    (at most `capacity` rows) reaches the driver. Repeated rows are packed row
    by row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    cut = keep(cut_documents(docs, tokenizer, capacity, end_id))
    lengths_found = keep(cut.groupBy("length").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in lengths_found.collect()}
    parts = lengths_found.select("length", F.ceil(F.col("n") / _PART_ROWS).alias("parts"))
    pieces = cut.join(F.broadcast(parts), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "parts"))
    counts = pieces.groupBy("length", "part").count()

    # Pieces of one length are numbered from 0; a slot says where a run of these numbers goes.
    slots, first, used = [], 0, dict.fromkeys(histogram, 0)
    for repeats, lengths in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length * _RANKS + used[length], first - used[length], offset))
            used[length] += repeats
            offset += length
        first += repeats
    slot_table = spark.sparkContext.broadcast(np.array(sorted(slots), np.int64).reshape(-1, 3).T)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, shifts, offsets = slot_table.value
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(starts, batch["length"].to_numpy() * _RANKS + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rank + shifts[at]), pa.array(offsets[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(
        F.broadcast(offsets), ["length", "part"]).select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"{_PIECES.format(id=kind)}, sequence_id long, offset long")
