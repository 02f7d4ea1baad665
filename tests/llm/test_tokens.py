"""Token ids, packing and token files against the tokenizer itself. All texts are made up for the tests."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetcheck.llm import packing, token_files
from fleetcheck.llm.word_ids import WordEncoder, tokenizer_file

TEXTS = [
    "The cat's out, isn't it?  Yes... really!! (no)", None, "", "\n\n", "café café, naïve: 12,5%;\tx.y?",
    "Мир. 你好, 世界!   a b", "don't. DON'T, 's. a.b.c. U.S.A.", "word " * 9000, "a", "a",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def expected(end_id):
    tokenizer = Tokenizer.from_str(tokenizer_file())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in TEXTS]


def test_words_give_the_ids_of_the_whole_text():
    encoder = WordEncoder(tokenizer_file(), remembered=5)
    assert [encoder.encode(t).tolist() for t in TEXTS] == [ids[:-1] for ids in expected(0)]


def test_random_texts_give_the_ids_of_the_whole_text():
    rng, encoder, tokenizer = random.Random(8), WordEncoder(tokenizer_file()), Tokenizer.from_str(tokenizer_file())
    assert encoder.encode("HABERLERİ, İ.").tolist() == tokenizer.encode("HABERLERİ, İ.", add_special_tokens=False).ids
    for _ in range(3000):
        text = "".join(rng.choices("aeZİıßéŉ\u0307\u0301 \u00a0\u2003\t\n,.'-!?19", k=rng.randint(1, 14)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_every_piece_has_one_place_without_gaps(docs):
    rows = packing.pack_documents(docs, tokenizer_file(), capacity=4096).collect()
    pieces = [(None if i == 3 else i, at // 4096, at, len(ids[at:at + 4096]), crc32(np.array(ids[at:at + 4096], "<u4")))
              for i, ids in enumerate(expected(1)) for at in range(0, len(ids), 4096)]
    assert Counter(tuple(r)[:5] for r in rows) == Counter(pieces)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
    assert len(filled) == 3


def test_plan_uses_each_piece_once_and_few_sequences():
    lengths = np.minimum(512, np.random.default_rng(7).lognormal(4.5, 1, 20_000).astype(int) + 1)
    histogram = dict(Counter(lengths.tolist()))
    plan = packing.plan_sequences(histogram, 512)
    used = Counter()
    for repeats, inside in plan:
        assert sum(inside) <= 512
        used.update({n: repeats * c for n, c in Counter(inside).items()})
    assert used == histogram
    assert sum(repeats for repeats, _ in plan) <= 1.01 * lengths.sum() / 512 + 1


def test_token_files_hold_all_ids_in_order(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer_file(), block_ids=50)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    ids, at = expected(2), 0
    for r in rows:
        own = ids[3 if r.doc_id is None else r.doc_id]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(own), own)
        at += len(own)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, *range(4, len(TEXTS))]


@pytest.mark.parametrize("n", [0, 1, 128, 129, 1000])
@pytest.mark.parametrize("counts", [[0, 3], [1, 2, 4, 8, 16, 32], [1 << i for i in range(40)]])
def test_codes_round_trip_and_stay_short(counts, n):
    lengths = token_files.code_lengths(np.array(counts))
    assert lengths.max() <= token_files.LONGEST_CODE
    ids = np.random.default_rng(n).choice(np.flatnonzero(counts), n).astype(np.uint32)
    bits, checkpoints = token_files.encode(ids, lengths, token_files.canonical_codes(lengths)[1])
    assert token_files.decode(bits, checkpoints, n, lengths).tolist() == ids.tolist()


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    assert packing.pack_documents(none, tokenizer_file()).count() == 0
    token_files.write_token_files(none, str(tmp_path / "tokens"), tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).count() == 0
