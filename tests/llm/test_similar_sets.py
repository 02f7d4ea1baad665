"""Groups of documents with similar shingles against all pairs. All texts are made up for the tests."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from fleetcheck.llm import similar_sets


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows, percent):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
    first = {r: min((i for (i, _), other in zip(rows, root) if other == r and i is not None), default=None) for r in root}
    return sorted(((i, len(s), first[r]) for (i, _), s, r in zip(rows, sets, root)), key=str)


@pytest.mark.parametrize("bucket_rows", [8192, 7])
def test_groups_equal_brute_force(spark, bucket_rows):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijé", k=5)) for _ in range(500)]
    texts, passage = [], rng.choices(words, k=60)
    for _ in range(12):  # near copies of near copies, and a passage that unlike texts share
        text = rng.choices(words, k=rng.choice([4, 12, 30, 80])) + passage * rng.randint(0, 1)
        for _ in range(8):
            texts.append(" ".join(text))
            text = text.copy()
            text[rng.randrange(len(text))] = rng.choice(words)
    text = rng.choices(words, k=50)
    for _ in range(70):  # a crowd around one text, whose members mostly aren't similar enough to each other
        texts.append(" ".join(rng.choice(words) if i in (rng.randrange(50), rng.randrange(50)) else w for i, w in enumerate(text)))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n "), None, "", " \t", "one", "ONE", "one two", "two one", "one one", "one two three"] + texts[:3]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9])]
    table = spark.createDataFrame([(*r, "x", b"x") for r in rows], "doc_id long, text string, n string, key binary")
    found = similar_sets.similar_documents(table, percent=90, bucket_rows=bucket_rows)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, 90)


def test_no_documents_and_no_links(spark):
    table = spark.createDataFrame([(1, "one two three four"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_sets.similar_documents(table).collect())) == [(1, 2, 1), (2, 0, 2)]
    assert similar_sets.similar_documents(table.limit(0)).count() == 0


def test_long_batches_are_cut_into_small_blocks():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 1000] * 900 + [None]})
    blocks = list(similar_sets._text_blocks(iter([batch])))
    assert [text for block in blocks for text in block["text"].to_pylist()] == batch["text"].to_pylist()
    assert max(map(len, blocks)) * 11_000 <= 4_100_000


def test_long_unlike_texts_are_told_apart_in_a_crowded_bucket(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    texts = [rng.choices(words, k=8500) for _ in range(40)]
    texts.append([*texts[0][:4000], "changed", *texts[0][4001:]])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = similar_sets._signed(table, 3).where("cell IS NULL").localCheckpoint()
    bucket = sets.selectExpr("*", "1L AS bucket", "true AS left", "key AS component")
    ids = {r.key: r.doc_id for r in sets.select("key", "doc_id").collect()}
    for every in (True, False):
        found = similar_sets._pairs(bucket, 90, crowded=True, every=every).collect()
        assert [{ids[r.a], ids[r.b]} for r in found] == [{0, 40}]
