"""Exact top-k search by inner product with a vector-approximation file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcheck.llm.storage import keep

_FOUND = "query_id long, vec_id long, score long"
_CELLS = 64
_ROWS_AT_ONCE = 16_384
_QUERIES_AT_ONCE = 512


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """`vector`: each component x of `embedding` as floor(scale * x), in rows (vec_id, vector).

    Left out are vectors that are null or empty or hold null or non-finite
    components, and rows without an id.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~unusable).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


class Cells:
    """Approximations of vectors: for each component, the number of the cell that it lies in."""

    def __init__(self, vectors: np.ndarray):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = -(-(high - low + 1) // _CELLS)
        self.numbers = ((vectors - low) // width).astype(np.uint8)
        self._low, self._width = low.astype(float), width.astype(float)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have with a vector of each cell."""
        bottom = self._low + self.numbers * self._width
        most = (np.maximum(queries, 0) * (self._width - 1)).sum(axis=1, keepdims=True)
        return queries @ bottom.T + most


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, vector ids, scores) of each query's `k` best vectors, ties to the smaller id.

    Cells give an upper bound for every score. The vectors with the highest
    bounds are read first; then those whose bound reaches the k-th best score so
    far, which makes the result certain.
    """
    cells = Cells(vectors)
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        chunk = queries[at:at + _QUERIES_AT_ONCE]
        bounds = cells.upper_bounds(chunk.astype(float))
        # Sums in floating point may be off by a little.
        bounds += 1 + 1e-9 * np.abs(bounds)
        for bound, query, query_id in zip(bounds, chunk, query_ids[at:at + _QUERIES_AT_ONCE], strict=True):
            bound[ids == query_id] = -np.inf
            first = np.argpartition(-bound, min(4 * k, len(ids)) - 1)[:4 * k]
            least = np.sort(vectors[first[bound[first] > -np.inf]] @ query)[-k:]
            read = np.flatnonzero((bound >= least[0]) if len(least) == k else (bound > -np.inf))
            scores = vectors[read] @ query
            best = np.lexsort((ids[read], -scores))[:k]
            yield np.full(len(best), query_id), ids[read][best], scores[best]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) for each length of vectors in the batch."""
    lengths = pc.list_value_length(batch["vector"])
    for length in pc.unique(lengths).to_pylist():
        own = batch.filter(pc.equal(lengths, length))
        yield own["vec_id"].to_numpy(), own["vector"].flatten().to_numpy().reshape(-1, length)


def nearest_vectors(table: DataFrame, k: int = 20, every: int = 20, scale: int = 64,
                    block_queries: int = 16_384) -> DataFrame:
    """The `k` vectors with the highest inner product for each vector whose id is divisible by `every`.

    Returns query_id, rank (from 1), vec_id and score. A query isn't its own
    result; ties go to the smaller vec_id. Vectors are those of `whole_vectors`,
    and only vectors of one length are compared. If a query's id occurs several
    times, its smallest vector counts; repeated candidates stay.

    Queries are broadcast in blocks of about `block_queries`, and each block
    passes over all vectors where they lie.
    """
    vectors = keep(whole_vectors(table, scale))
    queries = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = 1 + queries.count() // block_queries
    found = None
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        asked = table.sparkSession.sparkContext.broadcast(
            {q.shape[1]: (i, q) for part in block.combine_chunks().to_batches() for i, q in _by_length(part)})

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            held: dict[int, list] = {}

            def results(length: int) -> Iterator[pa.RecordBatch]:
                ids, rows = (np.concatenate(x) for x in zip(*held.pop(length), strict=True))
                query_ids, asking = asked.value[length]
                columns = map(np.concatenate, zip(*nearest(asking, query_ids, rows, ids, k), strict=True))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])

            for batch in batches:
                for ids, rows in _by_length(batch):
                    if rows.shape[1] in asked.value:
                        held.setdefault(rows.shape[1], []).append((ids, rows))
                        if sum(len(i) for i, _ in held[rows.shape[1]]) >= _ROWS_AT_ONCE:
                            yield from results(rows.shape[1])
            for length in list(held):
                yield from results(length)

        part = vectors.mapInArrow(search, _FOUND)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
