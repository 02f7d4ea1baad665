"""Short codes for vectors: a codebook for each part, trained by Lloyd's rounds over cover trees."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.llm.storage import keep

_BLOCK_ROWS = 2048
#: Whole components up to this size keep squared distances within 64 bits.
_LARGEST = 1 << 26
_TREE = "struct<rows:array<int>,ends:array<int>,radii:array<double>>"


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, ends, radii) of a cover tree with one node for each point.

    Nodes stand in preorder: node i is the point in row `rows[i]`, and its subtree
    holds the nodes from i to ends[i] - 1, all at most `radii[i]` away from it.
    Each child is the point farthest from its parent among those left, and takes
    the points within half of that distance that aren't as close to the parent.
    """
    n = len(points)
    rows, ends, radii = np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n)
    points = points.astype(float)

    def apart(center: int, others: np.ndarray) -> np.ndarray:
        difference = points[others] - points[center]
        return np.sqrt(np.einsum("ij,ij->i", difference, difference))

    # Subtrees still to be laid out: the first place, the center, and the other points with their distances.
    others = np.arange(1, n)
    waiting = [(0, 0, others, apart(0, others))] if n else []
    while waiting:
        at, center, others, distances = waiting.pop()
        rows[at], ends[at], radii[at] = center, at + 1 + len(others), distances.max(initial=0)
        at += 1
        while len(others) and (half := distances.max() / 2):
            child = distances.argmax()
            own = apart(others[child], others)
            taken = (own <= half) & (distances > half)
            taken[child] = False
            waiting.append((at, others[child], others[taken], own[taken]))
            at += 1 + int(taken.sum())
            taken[child] = True
            others, distances = others[~taken], distances[~taken]
        # What is left equals the center.
        rows[at:at + len(others)], ends[at:at + len(others)] = others, np.arange(at, at + len(others)) + 1
    return rows, ends, radii


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all whole-numbered points and entries."""
    return (points * points).sum(axis=1)[:, None] + (entries * entries).sum(axis=1) - 2 * (points @ entries.T)


def assign(points: np.ndarray, ends: np.ndarray, radii: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(first nodes, ends, entries) of node ranges that share their nearest entry; ties go to the lower entry.

    `points` are in the tree's order. If a node's nearest entry is closer than
    any other by over twice its radius, the same holds for its whole subtree.
    Otherwise the node is assigned alone and its children are looked at.
    """
    level = np.arange(min(1, len(points)))
    while len(level):
        squared = _squared(points[level], entries)
        best = squared.argmin(axis=1)
        if len(entries) > 1:
            nearest, second = np.sqrt(np.partition(squared, 1, axis=1)[:, :2].astype(float)).T
            # Roots in floating point may be off by a little.
            whole = second - nearest > 2 * radii[level] + 1e-6 * (1 + second)
        else:
            whole = np.ones(len(level), bool)
        whole |= ends[level] == level + 1
        yield level, np.where(whole, ends[level], level + 1), best
        # A node's first child follows it, and each next child follows the one before.
        children, opened = [], level[~whole]
        child, last = opened + 1, ends[opened]
        while len(child):
            children.append(child)
            child = ends[child]
            child, last = child[child < last], last[child < last]
        level = np.concatenate(children) if children else level[:0]


def _with_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors (ids, labels, vectors end to end) with a cover tree for each part."""
    label = vectors.schema["label"].dataType.simpleString()

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        points = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
        trees = [dict(zip(("rows", "ends", "radii"), cover_tree(part), strict=True)) for part in np.split(points, parts, axis=1)]
        tree = pa.struct([("rows", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("radii", pa.list_(pa.float64()))])

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        return pa.RecordBatch.from_arrays(
            [one(rows["vec_id"]), one(rows["label"]), one(rows["vector"].flatten()), pa.array([trees], pa.list_(tree))],
            names=["ids", "labels", "vectors", "trees"])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_ROWS):
                held.append(batch.slice(at, _BLOCK_ROWS))
                if sum(map(len, held)) >= _BLOCK_ROWS:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    return vectors.select("vec_id", "label", "vector").mapInArrow(
        plant, f"ids array<long>, labels array<{label}>, vectors array<long>, trees array<{_TREE}>")


def _over_trees(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[tuple]:
    """Each block with its points, and for each part the tree's rows, the points in its order and all assigned ranges."""
    for batch in batches:
        for block in (batch.slice(i, 1) for i in range(len(batch))):
            points = block["vectors"].flatten().to_numpy().reshape(-1, sum(entries.shape[1] for entries in codebooks))
            trees = block["trees"].flatten()
            assigned = []
            for tree, part, entries in zip(trees, np.split(points, len(codebooks), axis=1), codebooks, strict=True):
                order, ends, radii = (tree[name].values.to_numpy() for name in ("rows", "ends", "radii"))
                ranges = assign(part[order], ends, radii, entries)
                assigned.append((order, part[order], *map(np.concatenate, zip(*ranges, strict=True))))
            yield block, points, assigned


def _sums(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts and adds up the points of each part's entries, subtree by subtree."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(codebooks), len(codebooks[0]), 1 + codebooks[0].shape[1])
        sums = np.zeros(shape, np.int64)
        for _, _, assigned in _over_trees(batches, codebooks):
            for part, (_, points, first, end, entry) in enumerate(assigned):
                # With sums up to every node, a subtree's sum is one difference.
                counted = np.column_stack([np.ones(len(points), np.int64), points])
                upto = np.vstack([np.zeros_like(counted[:1]), counted.cumsum(axis=0)])
                np.add.at(sums[part], entry, upto[end] - upto[first])
        part, entry, place = (axis.ravel() for axis in np.indices(shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, place, sums.ravel())],
                                         names=["part", "entry", "place", "n"])

    return add


def _codes(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives each vector its entries' numbers and its summed squared distance to them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, points, assigned in _over_trees(batches, codebooks):
            codes = np.zeros((len(points), len(codebooks)), np.uint8)
            for part, (order, _, first, end, entry) in enumerate(assigned):
                by_start = np.argsort(first)
                codes[order, part] = np.repeat(entry[by_start], (end - first)[by_start])
            nearest = np.hstack([entries[codes[:, part]] for part, entries in enumerate(codebooks)])
            errors = ((points - nearest) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [block["ids"].flatten(), block["labels"].flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                names=["vec_id", "label", "code", "error"])

    return encode


def _usable(table: DataFrame, scale: int, parts: int) -> DataFrame:
    """Rows (vec_id, label, vector) with whole components, all of the longest vector's length rounded up to equal parts."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(scale * x.cast("double")) >= _LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    vectors = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~unusable).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"))
    longest = vectors.select(F.max(F.size("vector"))).first()[0] or parts
    length = -(-longest // parts) * parts
    return vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), length - F.size("vector"))))


def vector_codes(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Every vector as `parts` numbers of codebook entries, each part's codebook fitted to all vectors.

    Components x of `embedding` count as floor(scale * x), and vectors are cut
    into equal consecutive parts. A codebook starts with the parts of the
    `entries` (at most 256) smallest vec_ids. Each round assigns every part to the
    nearest entry, ties to the lower one, and moves each entry to the floor of its
    parts' mean; unused entries stay.

    Returns vec_id, code (two hex digits for each part), error (the squared
    distance to the entries), label_error (the error of all vectors with this
    `label`, nulls together) and codebooks_sha256 (of all entries' components,
    joined by commas). Left out are rows without an id and vectors that are null
    or empty or hold components that are null, not finite, or 2^26 or more after
    scaling. Shorter vectors are filled up with zeros. Repeated rows count each time.

    Vectors are kept in blocks with a cover tree for each part. The driver sees
    only sums for each entry.
    """
    vectors = _usable(table, scale, parts)
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"].to_pylist()
    codebooks = np.split(np.array(first, np.int64).reshape(len(first), -1 if first else parts), parts, axis=1)
    blocks = keep(_with_trees(vectors, parts))
    for _ in range(rounds if first else 0):
        sums = blocks.mapInArrow(_sums(codebooks), "part long, entry long, place long, n long").groupBy(
            "part", "entry", "place").agg(F.sum(F.col("n").cast("decimal(38, 0)")).alias("n"))
        total = {(r.part, r.entry, r.place): int(r.n) for r in sums.collect()}
        for (part, entry, place), n in total.items():
            if place and (count := total[part, entry, 0]):
                codebooks[part][entry, place - 1] = n // count
    label = vectors.schema["label"].dataType.simpleString()
    coded = keep(blocks.mapInArrow(_codes(codebooks), f"vec_id long, label {label}, code string, error long"))
    by_label = keep(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
