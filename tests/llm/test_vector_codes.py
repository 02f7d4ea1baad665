"""Vector codes against plain Lloyd's rounds over all pairs."""

import hashlib

import numpy as np

from fleetcheck.llm import vector_codes


def expected(vectors, labels, entries, rounds):
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    codes, errors, components = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            for entry in set(nearest) if not last else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        components += map(str, book.ravel())
    sums = {label: sum(int(e) for e, other in zip(errors, labels) if other == label) for label in labels}
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    return [(i, bytes(c).hex(), int(e), sums[label], digest)
            for i, (c, e, label) in enumerate(zip(np.array(codes, np.uint8).T, errors, labels))]


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "_BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 1, (6, 8))
    vectors = np.float32(centers[rng.integers(0, 6, 400)] + rng.normal(0, 0.02, (400, 8)))
    vectors[30:60], vectors[100:140] = vectors[0], 0  # repeated rows and ties
    labels = [None if i % 7 == 0 else int(i % 3) for i in range(400)]
    odd = [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("inf")] * 8, 1, "x"),
           (904, [], 1, "x"), (905, [1e30] * 8, 1, "x"), (None, [0.0] * 8, 1, "x")]
    rows = [(i, [float(x) for x in v], label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string")
    for entries, rounds in [(16, 4), (1, 1), (256, 2)]:
        found = vector_codes.vector_codes(table, entries=entries, rounds=rounds)
        assert sorted(map(tuple, found.collect())) == expected(vectors, labels, entries, rounds)
    assert vector_codes.vector_codes(table.where("vec_id > 899")).count() == 0
    short = spark.createDataFrame([(1, [0.5] * 5, None), (2, [0.5], None)], "vec_id long, embedding array<float>, label int")
    assert {r.vec_id: r.code for r in vector_codes.vector_codes(short).collect()} == {1: "00000000", 2: "01010100"}


def test_subtrees_lie_within_their_radius():
    points = np.random.default_rng(3).integers(-50, 50, (300, 3))
    points[50:80] = points[0]
    rows, ends, radii = vector_codes.cover_tree(points)
    assert sorted(rows) == list(range(300))
    for node in range(300):
        inside = points[rows[node:ends[node]]] - points[rows[node]]
        assert np.sqrt((inside ** 2).sum(axis=1)).max() <= radii[node] + 1e-9
