"""Documents whose word sequences overlap almost wholly, by an R-tree over counts of hashed shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.llm.components import connected_components
from fleetcheck.llm.storage import keep, settled, spread

#: Texts are cut into shingles in blocks of so many bytes, which take about 15 times as much memory.
_TEXT_BYTES = 4_000_000
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
#: Shingles are counted in so many cells to tell frequent ones, and documents are points with so many coordinates.
_CELL_BITS, _GROUPS = 16, 64
#: Bits of a set's sketch: one is set if an odd number of the set's shingles falls on it.
_SKETCH_BITS = 2048
_LEAF = 32
_BUCKET_ROWS = 8192
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _sort_each(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort the values between every two offsets, in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the different hashed shingles of each text in ascending order, end to end.

    Words are separated by ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle, and a text without words has none.
    """
    plain = pa.array([(t or "").encode().lower().translate(_SPACES) for t in texts], pa.large_binary())
    split = pc.split_pattern(plain, b" ")
    coded = split.flatten().dictionary_encode()
    full = ~pc.equal(coded.dictionary, b"").to_numpy(zero_copy_only=False)
    hashes = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    places = coded.indices.to_numpy()
    document = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    used = full[places]
    hashes, document = hashes[places[used]], document[used]
    counts = np.bincount(document, minlength=len(texts))
    # A short text is filled up to one shingle with a hash that no word has.
    short = np.flatnonzero((counts > 0) & (counts < words))
    filling = np.repeat(short, words - counts[short])
    hashes, document = np.append(hashes, np.zeros(len(filling), np.uint64)), np.append(document, filling)
    order = np.argsort(document, kind="stable")
    hashes, document = hashes[order], document[order]
    whole = np.flatnonzero(document[words - 1:] == document[:max(0, len(document) - words + 1)])
    rolled, document = np.zeros(len(whole), np.uint64), document[whole]
    for i in range(words):
        rolled = _mixed(rolled + hashes[whole + i])
    _sort_each(rolled, np.append(0, np.bincount(document, minlength=len(texts)).cumsum()))
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (document[1:] != document[:-1])
    return rolled[new], np.append(0, np.bincount(document[new], minlength=len(texts)).cumsum())


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of limited text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum()
        cuts = np.searchsorted(sizes, np.arange(_TEXT_BYTES, sizes[-1] if len(sizes) else 0, _TEXT_BYTES))
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in pairwise(offsets)]


def _sketches(hashes: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """A row of 64-bit words with the sketch of each document's shingles."""
    bit = (hashes // np.uint64(_GROUPS)) % np.uint64(_SKETCH_BITS)
    words = np.zeros(documents * (_SKETCH_BITS // 64), np.uint64)
    place = document * (_SKETCH_BITS // 64) + (bit // np.uint64(64)).astype(np.int64)
    np.bitwise_xor.at(words, place, np.uint64(1) << bit % np.uint64(64))
    return words.reshape(-1, _SKETCH_BITS // 64)


def _read_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, _SKETCH_BITS // 64)


def _near(a: np.ndarray, b: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """False for pairs of sketches whose sets, of `total` shingles together, can't share `percent` % of their union.

    Each shingle that only one of them has changes one bit, so as many differ at least.
    """
    differing = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return (100 + percent) * differing <= (100 - percent) * total


class RTree:
    """Points of non-negative counts in boxes, each split at the median of its widest coordinate.

    Of each box the largest coordinates, the smallest set size and the common
    component are known. In a leaf, sketches tell more pairs apart: the counts
    of long texts are all alike.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, components: np.ndarray, sketches: np.ndarray):
        self.points, self.sizes, self.components, self.sketches = points, sizes, components, sketches

    def _box(self, rows: np.ndarray) -> tuple[np.ndarray, int, int]:
        components = self.components[rows]
        return self.points[rows].max(axis=0), self.sizes[rows].min(), components[0] if (components == components[0]).all() else -1

    def partners(self, percent: int, every: bool, left: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of rows from different components that may share `percent` % of their union.

        Two sets share at most the sum of their smaller coordinates. With `every`
        all such pairs come, otherwise one at least for each row that has any.
        Only pairs with an end in `left` count.
        """
        still_open = left.copy()
        waiting = [(np.arange(len(self.points)), np.flatnonzero(left))]
        while waiting:
            rows, asking = waiting.pop()
            asking = asking[still_open[asking]]
            top, smallest, component = self._box(rows)
            shared = np.minimum(self.points[asking], top).sum(axis=1)
            near = ((100 + percent) * shared >= percent * (self.sizes[asking] + smallest)) & (self.components[asking] != component)
            asking = asking[near]
            if not len(asking):
                continue
            if len(rows) > _LEAF:
                spread = self.points[rows]
                widest = (spread.max(axis=0) - spread.min(axis=0)).argmax()
                order = rows[np.argsort(spread[:, widest], kind="stable")]
                half = len(order) // 2
                waiting += [(order[half:], asking), (order[:half], asking)]
                continue
            for at in range(0, len(asking), _BUCKET_ROWS // _LEAF):
                some = asking[at:at + _BUCKET_ROWS // _LEAF]
                shared = np.minimum(self.points[some, None], self.points[rows]).sum(axis=2)
                total = self.sizes[some, None] + self.sizes[rows]
                hits = ((100 + percent) * shared >= percent * total) & (self.components[some, None] != self.components[rows])
                a, b = np.nonzero(hits)
                hits[a, b] = _near(self.sketches[some[a]], self.sketches[rows[b]], total[a, b], percent)
                if not every:
                    # The pair that looks most alike.
                    best = np.where(hits, 2 * shared - total, np.iinfo(np.int64).min).argmax(axis=1)
                    hits &= best[:, None] == np.arange(len(rows))
                    still_open[some[hits.any(axis=1)]] = False
                for a, b in zip(*np.nonzero(hits), strict=True):
                    yield some[a], rows[b]


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by bucket, in batches that hold all rows of their buckets."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(last))
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _pairs(buckets: DataFrame, percent: int, crowded: bool, every: bool = True) -> DataFrame:
    """Different pairs (a, b) of set keys that meet in a bucket of `buckets(bucket, key, n, point)` and may be similar.

    Crowded buckets also need the columns left, component and sketch.

    A bucket that isn't `crowded` fits in one leaf, and all its pairs are looked at, together with those of
    other buckets. In others a tree finds the pairs of different components; see `RTree.partners`.
    """
    def in_leaves(points: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets, sizes = rows["bucket"].to_numpy(), rows["n"].to_numpy()
        for shift in range(1, _LEAF):
            a = np.flatnonzero(buckets[shift:] == buckets[:-shift])
            if not len(a):
                break
            a = a[100 * np.minimum(sizes[a], sizes[a + shift]) >= percent * np.maximum(sizes[a], sizes[a + shift])]
            shared = np.minimum(points[a], points[a + shift]).sum(axis=1)
            a = a[(100 + percent) * shared >= percent * (sizes[a] + sizes[a + shift])]
            yield a, a + shift

    def in_trees(points: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets, sizes, left = (rows[c].to_numpy(zero_copy_only=False) for c in ("bucket", "n", "left"))
        components, sketches = rows["component"].dictionary_encode().indices.to_numpy(), _read_sketches(rows["sketch"])
        cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(buckets)]
        for a, b in pairwise(cuts):
            found = list(RTree(points[a:b], sizes[a:b], components[a:b], sketches[a:b]).partners(percent, every, left[a:b]))
            if found:
                yield tuple(a + np.array(found).T)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            points = np.frombuffer(b"".join(rows["point"].to_pylist()), np.int32).reshape(-1, _GROUPS)
            for pairs in (in_trees if crowded else in_leaves)(points, rows):
                yield pa.RecordBatch.from_arrays([rows["key"].take(pa.array(side)) for side in pairs], names=["a", "b"])

    found = spread(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(search, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _dealt(members: DataFrame, bucket_rows: int) -> DataFrame:
    """Rows (bucket, key, left) of limited buckets, from rows (token, key, rows) of shared tokens.

    A larger group is dealt into parts, and every two parts meet in a bucket.
    """
    parts = F.ceil(F.col("rows") / bucket_rows).cast("int")
    part = F.pmod(F.xxhash64("key"), parts).cast("int")
    dealt = members.select("token", "key", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    return dealt.select(F.xxhash64("token", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"),
                        "key", (F.col("part") <= F.col("other")).alias("left"))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that their sketches don't tell apart."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _near(*(_read_sketches(batch[f"sketch_{side}"]) for side in "ab"), batch["total"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    of_a, of_b = (sets.select(F.col("key").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n").alias(f"n_{side}"))
                  for side in "ab")
    return pairs.join(of_a, "a").join(of_b, "b").select(
        "a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("total")).mapInArrow(compare, "a binary, b binary")


@settled
def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share `percent` % of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    of_a, of_b = (sets.select(F.col("key").alias(side), F.col("hashes").alias(f"of_{side}")) for side in "ab")
    return keep(spread(pairs, "a", "b").join(of_a, "a")).join(of_b, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a binary, b binary")


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Two kinds of rows: each document's set (n, key, point, sketch), and counts of hashed shingles (cell, count)."""
    names = ["doc_id", "n", "key", "point", "sketch", "cell", "count"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in _text_blocks(batches):
            hashes, offsets = shingle_sets(batch["text"].to_pylist(), words)
            cells += np.bincount((hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64), minlength=len(cells))
            sizes = np.diff(offsets)
            document = np.repeat(np.arange(len(sizes)), sizes)
            group = document * _GROUPS + (hashes % np.uint64(_GROUPS)).astype(np.int64)
            points = np.bincount(group, minlength=len(sizes) * _GROUPS).astype(np.int32).reshape(-1, _GROUPS)
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(_set_keys(hashes, offsets)),
                                              pa.array([p.tobytes() for p in points], pa.binary()),
                                              pa.array([s.tobytes() for s in _sketches(hashes, document, len(sizes))], pa.binary()),
                                              none, none], names=names)
        used = np.flatnonzero(cells)
        none, nothing = pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.binary())
        yield pa.RecordBatch.from_arrays([none, none, nothing, nothing, nothing, pa.array(used), pa.array(cells[used])], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n long, key binary, point binary, sketch binary, cell long, count long")


def _rarest(docs: DataFrame, rarity: Broadcast, words: int, percent: int) -> DataFrame:
    """Rows (token, key, n): each set's rarest shingles, so many that any similar set has one of them among its own rarest.

    `rarity` ranks the cells of hashed shingles. A token is a shingle's hash with
    its cell replaced by the cell's rank, so tokens are in order of rarity.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        in_cell = np.uint64(64 - _CELL_BITS)
        for batch in _text_blocks(batches):
            hashes, offsets = shingle_sets(batch["text"].to_pylist(), words)
            keys, sizes = _set_keys(hashes, offsets), np.diff(offsets)
            cells = hashes >> in_cell
            tokens = hashes ^ ((cells ^ rarity.value[cells.astype(np.int64)]) << in_cell)
            _sort_each(tokens, offsets)
            fresh = np.array([key not in seen and not seen.add(key) for key in keys], bool)
            # A similar set holds at least `percent` % of this one, so one of the taken shingles.
            taken = np.where(fresh & (sizes > 0), sizes + 1 - -(-percent * sizes // 100), 0)
            document = np.repeat(np.arange(len(sizes)), taken)
            place = np.arange(len(document)) - np.repeat(taken.cumsum() - taken, taken) + offsets[:-1][document]
            yield pa.RecordBatch.from_arrays([pa.array(tokens[place].view(np.int64)), pa.array(keys, pa.binary()).take(pa.array(document)),
                                              pa.array(sizes[document])], names=["token", "key", "n"])

    return docs.select("text").mapInArrow(choose, "token long, key binary, n long")


@settled
def _hashes(docs: DataFrame, signed: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """Rows (key, hashes) with the shingles of the sets with these keys, taken from one document each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_blocks(batches):
            hashes, offsets = shingle_sets(batch["text"].to_pylist(), words)
            yield pa.RecordBatch.from_arrays([
                pa.array(_set_keys(hashes, offsets), pa.binary()),
                pa.array([hashes[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary())], names=["key", "hashes"])

    chosen = keep(signed.join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("id")).select("id").distinct())
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["id"]), "left_semi").select("text")
    return keep(texts.mapInArrow(read, "key binary, hashes binary")).join(keys, "key", "left_semi").dropDuplicates(["key"])


@settled
def _members(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (token, key, rows) of the sets that have a token in common with another set they may be similar to."""
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for row in signed.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("count").alias("n")).toLocalIterator():
        counts[row.cell] = row.n
    rarity = np.empty(len(counts), np.uint64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    tokens = keep(_rarest(docs, docs.sparkSession.sparkContext.broadcast(rarity), words, percent))
    close = (F.count("*") > 2) | (100 * F.min("n") >= percent * F.max("n"))
    # Numbers in place of keys let Spark aggregate without sorting.
    number = F.xxhash64("key")
    shared = tokens.groupBy("token").agg((close & (F.min(number) < F.max(number))).alias("shared"), F.count("*").alias("rows"))
    return tokens.join(keep(shared.where("shared").select("token", "rows")), "token").select("token", "key", "rows").distinct()


@settled
def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90, bucket_rows: int = _BUCKET_ROWS) -> DataFrame:
    """Every document with the group of documents that similar word sequences link it to.

    A document's set holds its different runs of `words` words, in lower case
    (A-Z) and split at ASCII white space. Two documents link if their sets share
    `percent` % of their union. Returns doc_id, n_shingles (the set's size) and
    component_id: the smallest doc_id that links reach, itself included.

    Null texts and texts without words have an empty set and link with nothing.
    Repeated texts count as one set. Rows without an id are null there, but link others.

    Two similar sets share one of their rarest shingles, whatever order says
    which are rare. So sets meet in buckets of such shingles. There, counts of
    hashed shingles tell which pairs may be similar, in crowded buckets by an
    R-tree, sketches rule out more, and whole sets decide. Sets in crowded buckets are first linked to
    one other set each; all pairs that no link connects yet are compared once
    most of these first guesses fail.
    """
    signed = keep(_signed(docs, words))
    members = _members(docs, signed, words, percent)
    sets = keep(signed.join(members.select("key").distinct(), "key").select("key", "n", "point", "sketch").dropDuplicates(["key"]))
    few = members.where(F.col("rows") <= _LEAF).select(F.col("token").alias("bucket"), "key").join(sets.drop("sketch"), "key")
    pairs = keep(_alike(keep(_pairs(few, percent, crowded=False)), sets, percent))
    crowds = keep(_dealt(members.where(F.col("rows") > _LEAF), bucket_rows).join(sets, "key"))
    keys = keep(pairs.select(F.explode(F.array("a", "b")).alias("key")).union(crowds.select("key")).distinct())
    hashes = _hashes(docs, signed, keys, words)

    links = _similar(pairs, hashes, percent)
    roots = connected_components(links)
    every, done = False, crowds.isEmpty()
    while not done:
        grouped = crowds.join(roots, F.col("key") == F.col("node"), "left").withColumn("component", F.coalesce("root", "key"))
        candidates = keep(_pairs(grouped, percent, crowded=True, every=every))
        found = _similar(candidates, hashes, percent)
        # While most candidates are similar, each round joins most components of a crowd, so few pairs are left.
        every, done = 2 * found.count() <= candidates.count(), every
        if not found.isEmpty():
            links = links.union(found)
            roots = connected_components(links)

    documents = signed.where("cell IS NULL").join(roots, F.col("key") == F.col("node"), "left").select(
        "doc_id", "n", F.coalesce("root", "key").alias("root"))
    first = keep(documents.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("first_id")))
    return documents.join(first, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first_id", "doc_id").alias("component_id"))
