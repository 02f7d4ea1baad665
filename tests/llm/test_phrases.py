"""Collocations against counts of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from fleetcheck.llm import phrases

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(rows, longest, least, percent, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        n, scored = total[lang], []
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            inside = (b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if all(100 * b < percent * a for b in inside):
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = ["The", "the", "É", "é", "new", "york", " ", "x\x00y", "a-b", "of"]
    texts = ["".join(w + rng.choice(["  ", " ", " ", "\t", ", ", "\r\n", ". "]) for w in rng.choices(words, range(1, 11), k=rng.randint(0, 60)))
             for _ in range(120)]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts + texts[:20]] + [("en", None), ("fr", ""), ("fr", "once")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    # Small blocks, so that texts are cut and counters merged.
    monkeypatch.setattr(phrases, "_BLOCK_BYTES", 100)
    for least, percent, top in [(8, 100, 2000), (5, 60, 7)]:
        found = phrases.collocations(table, 4, least, percent, top)
        assert sorted(map(tuple, found.collect())) == expected(rows, 4, least, percent, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_blocks_end_where_pieces_end():
    import pyarrow as pa
    text = "one two, three four. " * 1_500_000
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    blocks = [data for _, data in phrases._blocks(iter([batch]))]
    assert len(blocks) == 2
    assert sum(data.count(b"one two\n") for data in blocks) == 1_500_000
