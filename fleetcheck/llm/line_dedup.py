"""Remove lines that occur elsewhere in the same or nearly the same words, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcheck.llm.components import connected_components
from fleetcheck.llm.storage import keep, settled, spread

_BANDS = 5
_BAND_ROWS = 2
#: Buckets of up to so many lines are compared line by line.
_FEW = 4
#: Shingles are cut from pieces of a line that start so many characters apart: reaching a character
#: takes time in proportion to its place, which would add up in very long lines.
_STRIDE = 32
#: The columns of a line's sketch, 64 bits each: a bit is set if an odd number of the line's shingles falls on it.
_SKETCH = [f"sketch_{word}" for word in range(8)]


def _plain(line: str | Column) -> Column:
    """A line as it is compared: in lower case, without spaces around it."""
    return F.trim(F.lower(line))


def _long_enough(line: str, least_chars: int) -> Column:
    return F.length(_plain(line)) >= least_chars


def _pieces(line: Column, length: int) -> Column:
    """Overlapping pieces of a line, so that each run of `length` characters lies in exactly one of them."""
    longest = length + _STRIDE - 1
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{length},{longest}}})).{{1,{_STRIDE}}}"), 1)


def _shingles(line: Column, length: int) -> Column:
    """The 64-bit hashes of a line's shingles, repeats included: `length` characters from every character on."""
    def in_piece(piece: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(piece) - (length - 1))
        return F.transform(starts, lambda at: F.xxhash64(F.substring(piece, at, F.lit(length))))

    return F.flatten(F.transform(_pieces(line, length), in_piece))


def _hashes(lines: DataFrame, length: int) -> DataFrame:
    """Rows (line_key, hash) for the shingles at every place of each line.

    A row for each shingle and an aggregate take far less time than functions over arrays.
    """
    pieces = lines.select("line_key", F.explode(_pieces(_plain("line"), length)).alias("piece"))
    starts = F.sequence(F.lit(1), F.length("piece") - (length - 1))
    return pieces.select("line_key", "piece", F.explode(starts).alias("at")).select(
        "line_key", F.xxhash64(F.substring("piece", F.col("at"), F.lit(length))).alias("hash"))


def _banded(lines: DataFrame, length: int) -> DataFrame:
    """Rows (line_key, band) with each band's key: the hash of the smallest shingle hashes under the band's own orders."""
    # Flipping fixed random bits puts the hashes in another order.
    flips = [(order + 1) * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for order in range(_BANDS * _BAND_ROWS)]
    smallest = _hashes(lines, length).groupBy("line_key").agg(
        *(F.min(F.col("hash").bitwiseXOR(F.lit(bits))).alias(f"order_{i}") for i, bits in enumerate(flips)))
    keys = (F.xxhash64(F.lit(band), *(f"order_{band * _BAND_ROWS + row}" for row in range(_BAND_ROWS)))
            for band in range(_BANDS))
    return smallest.select("line_key", F.explode(F.array(*keys)).alias("band"))


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line: its document, its place, its text and a 64-bit key of the text in lower case."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n"))).select(
        "doc_id", "text_key", F.col("pos").alias("line_no"), F.col("col").alias("line"),
        F.xxhash64(_plain("col")).alias("line_key")).where(F.length("line") > 0)


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """The pairs (a, b) of line keys whose lines have at least this Jaccard similarity."""
    of_a, of_b = (texts.select(F.col("line_key").alias(c), F.col("line").alias(f"of_{c}"), F.col("n").alias(f"n_{c}"))
                  for c in ("a", "b"))
    # Sets whose sizes differ by more than this can't be similar enough.
    near = keep(spread(pairs, "a", "b").join(of_a, "a")).join(of_b, "b").where(
        F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    shared = F.size(F.array_intersect(_shingles(F.col("of_a"), shingle), _shingles(F.col("of_b"), shingle)))
    # A filter on the sets would compute them again, so they are counted and written first.
    counted = keep(near.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), shared.alias("shared")))
    return counted.where(F.col("shared") >= similarity * (F.col("n") - F.col("shared"))).select("a", "b")


def _near(differing: Column, shingles: Column, similarity: float) -> Column:
    """False if two lines with so many differing bits in their sketches, and so many shingles in all, can't be similar.

    Each shingle that only one of them has changes one bit, so as many differ at least.
    """
    return differing <= (1 - similarity) / (1 + similarity) * shingles + 0.001


def _rarest_shingles(texts: DataFrame, length: int, similarity: float) -> DataFrame:
    """Rows (line_key, hash, n, first, sketch): the rarest shingles of each line, so many that any two similar lines share one.

    `n` counts all shingles of the line. The shorter line of a similar pair has
    a shared one even among its `first` ones. For the sketch see `_SKETCH`.

    Lines that have a long passage in common but differ otherwise don't meet,
    as its shingles aren't rare among them.
    """
    hashes = keep(_hashes(texts, length).distinct())
    frequency = keep(hashes.groupBy("hash").agg(F.count("*").alias("lines")))
    line = Window.partitionBy("line_key")
    sketch = (F.bit_xor(F.expr(f"if((shiftright(hash, 6) & 7) = {word}, shiftleft(1L, int(hash & 63)), 0L)")).over(line).alias(name)
              for word, name in enumerate(_SKETCH))
    ranked = hashes.join(frequency, "hash").select(
        "line_key", "hash", "lines", F.row_number().over(line.orderBy("lines", "hash")).alias("rank"),
        F.count("*").over(line).alias("n"), *sketch)
    # A similar line lacks at most these shares of the shingles, the second if it is no shorter; rounding must not lower them.
    any_length, no_shorter = (F.col("rank") <= F.floor(lacking * F.col("n") + 0.001) + 1
                              for lacking in (1 - similarity, (1 - similarity) / (1 + similarity)))
    return keep(ranked.where(any_length & (F.col("lines") > 1)).select(
        "line_key", "hash", "n", no_shorter.alias("first"), *_SKETCH))


def _with_one_partner(rarest: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of each line with one of those that share a rare shingle, another one for each shingle.

    Pairs that their sketches tell apart are left out.
    """
    line = F.struct(F.xxhash64("line_key", "hash"), "line_key", "n", *_SKETCH)
    chosen = keep(rarest.groupBy("hash").agg(F.min(line).alias("chosen")))
    differing = sum((F.bit_count(F.col(word).bitwiseXOR(F.col(f"chosen.{word}"))) for word in _SKETCH), F.lit(0))
    return rarest.join(chosen, "hash").where(
        (F.col("line_key") != F.col("chosen.line_key")) & _near(differing, F.col("n") + F.col("chosen.n"), similarity)).select(
        F.least("line_key", "chosen.line_key").alias("a"), F.greatest("line_key", "chosen.line_key").alias("b"))


def _between_groups(rarest: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines that share a rare shingle and aren't joined by `links`, directly or through others.

    Pairs that their sketches tell apart are left out, whole groups first.
    """
    members = keep(rarest.join(connected_components(links), F.col("line_key") == F.col("node"), "left").select(
        "hash", "line_key", "n", "first", F.coalesce("root", "line_key").alias("group"), *_SKETCH))
    # Groups are paired before their lines, so a large group's own lines never meet.
    groups = keep(members.groupBy("hash", "group").agg(
        F.max("first").alias("first"), F.max("n").alias("n"), *(F.bit_and(word).alias(f"all_{word}") for word in _SKETCH),
        *(F.bit_or(word).alias(f"any_{word}") for word in _SKETCH)))
    of_a, of_b = (groups.select("hash", *(F.col(c).alias(f"{c}_{s}") for c in groups.columns if c != "hash")) for s in "ab")
    # A bit that all lines of one group have and none of the other differs in each pair.
    differing = sum((F.bit_count(F.col(f"all_{word}_{s}").bitwiseAND(F.bitwise_not(f"any_{word}_{other}")))
                     for word in _SKETCH for s, other in ("ab", "ba")), F.lit(0))
    met = keep(of_a.join(of_b, "hash").where("group_a < group_b and (first_a or first_b)").where(
        _near(differing, F.col("n_a") + F.col("n_b"), similarity)).select("hash", "group_a", "group_b"))
    lines_a, lines_b = (members.select("hash", F.col("group").alias(f"group_{s}"), F.col("line_key").alias(s), F.col("n").alias(f"n_{s}"),
                                       F.col("first").alias(f"first_{s}"), *(F.col(word).alias(f"{word}_{s}") for word in _SKETCH[::2]))
                        for s in "ab")
    # Half a sketch tells most lines apart and is less to shuffle.
    differing = sum((F.bit_count(F.col(f"{word}_a").bitwiseXOR(F.col(f"{word}_b"))) for word in _SKETCH[::2]), F.lit(0))
    return met.join(lines_a, ["hash", "group_a"]).join(lines_b, ["hash", "group_b"]).where(
        "(first_a and n_a <= n_b) or (first_b and n_b <= n_a)").where(_near(differing, F.col("n_a") + F.col("n_b"), similarity)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


@settled
def line_links(docs: DataFrame, similarity: float = 0.8, shingle: int = 12, least_chars: int = 16) -> DataFrame:
    """Links (a, b) between the keys of different lines whose shingle sets have at least this Jaccard similarity.

    Lines that share a band's key meet in a bucket. In a small bucket each line
    is compared with each other one. Lines of crowded buckets are compared where
    they share rare shingles: first with a few partners, then with every line
    that isn't in their group yet. So links within a group may be left out, but
    no group is split. Sketches of the sets rule out most unlike lines; whole
    shingle sets decide on all others.
    """
    lines = _lines(docs).where(_long_enough("line", least_chars))
    banded = keep(_banded(lines, shingle))
    shared = keep(banded.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1"))
    # Joins with a written table can be split where one key has very many rows.
    buckets = keep(banded.join(shared, "band"))
    copies = keep(lines.select("line_key", "line").join(keep(buckets.select("line_key").distinct()), "line_key", "left_semi"))
    # Copies are grouped before they are dealt, so a very common line is one row. Without
    # the written table, Spark would leave out the second exchange by the same key.
    different = keep(copies.groupBy("line_key").agg(_plain(F.first("line")).alias("line")))
    texts = keep(spread(different, "line_key").select(
        "line_key", "line", F.size(F.array_distinct(_shingles(F.col("line"), shingle))).alias("n")))

    few = buckets.where(F.col("rows") <= _FEW)
    of_a, of_b = (few.select("band", F.col("line_key").alias(side)) for side in "ab")
    crowd = buckets.where(F.col("rows") > _FEW).select("line_key").distinct()
    rarest = _rarest_shingles(texts.join(crowd, "line_key", "left_semi"), shingle, similarity)
    pairs = keep(of_a.join(of_b, "band").where("a < b").select("a", "b").union(_with_one_partner(rarest, similarity)).distinct())
    links = keep(_similar(pairs, texts, similarity, shingle))
    rest = keep(_between_groups(rarest, links, similarity).distinct().join(pairs, ["a", "b"], "left_anti"))
    return links.union(_similar(rest, texts, similarity, shingle))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, shingle: int = 12,
                           least_chars: int = 16) -> DataFrame:
    """The documents without lines that repeat an earlier line exactly or nearly.

    Of each group of similar lines the first stays, in the order of doc_id, a
    hash of the text, and the line's place. Lines with fewer than `least_chars`
    characters go only if they repeat exactly (letter case and outer spaces
    aside); blank lines stay. All columns are kept; `n_chars`, if there is
    one, is set to the new length. A document whose every line goes keeps its
    row with an empty text; a null text stays null. Rows with the same id and
    text count as one document and keep the same lines.
    """
    roots = connected_components(line_links(docs, similarity, shingle, least_chars))
    places = _lines(docs).where(_long_enough("line", 1)).select(
        "line_key", F.struct("doc_id", "text_key", "line_no").alias("place"))
    groups = keep(places.join(roots, F.col("line_key") == F.col("node"), "left").select(
        F.coalesce("root", "line_key").alias("group"), "place"))
    firsts = keep(groups.groupBy("group").agg(
        F.min("place").alias("first"), F.max("place").alias("last")).where("first < last"))
    repeated = groups.join(firsts, "group").where("place > first").groupBy("place.doc_id", "place.text_key").agg(
        F.collect_set("place.line_no").alias("repeated"))

    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    marked = rows.join(repeated, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return marked.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
