"""Language of whole texts by piece probabilities summed over all segmentations."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.llm.labels import held_out
from fleetcheck.llm.storage import keep

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_WORD_START = "▁"
_REMEMBERED = 600_000
_TINY = 1e-100
_UNKNOWN = 1e-7
_TEXTS_AT_ONCE = 500


def vocabulary_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[str]:
    """The pieces of a public vocabulary that hold letters and nothing else, in lower case.

    A piece that starts a word begins with the vocabulary's mark for that.
    `folder` defaults to the variable TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = (vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size()))
    return sorted({p for p in pieces if p.removeprefix(_WORD_START).isalpha()})


class PieceModel:
    """Probabilities of a vocabulary's pieces in each language.

    A word's probability is the sum, over all ways to cut it into pieces, of the
    product of their probabilities. A character that isn't in the vocabulary is
    a piece with the same small probability in every language.
    """

    def __init__(self, pieces: list[str], counts: np.ndarray):
        """`counts` has a row for each piece and a column for each language."""
        self._rows = {p: i for i, p in enumerate(pieces)}
        # The last row stands for text that is no piece.
        self._shares = np.vstack([(counts + 0.1) / (counts + 0.1).sum(axis=0), np.zeros((1, counts.shape[1]))])
        self._longest = max(map(len, pieces), default=1)
        self._known: dict[str, int] = {}
        # Row 0 is for what has no letters.
        self._logs = np.zeros((1, counts.shape[1]))

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Each word's log-probability in each language, by the forward algorithm.

        Words of one length are handled together: sums[i] holds the probability
        of their first i characters.
        """
        logs = np.zeros((len(words), self._shares.shape[1]))
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        none, find = len(self._rows), self._rows.get
        for length, at in by_length.items():
            marked = [_WORD_START + words[i] for i in at]
            sums, scale = [np.ones((len(at), logs.shape[1]))], np.zeros((len(at), 1))
            for end in range(1, length + 2):
                total = sums[-1] * _UNKNOWN
                for start in range(max(0, end - self._longest), end):
                    rows = [find(w[start:end], none) for w in marked]
                    if min(rows) < none:
                        total += sums[start - end] * self._shares[rows]
                sums = [*sums[-self._longest + 1:], total]
                largest = total.max(axis=1, keepdims=True)
                if largest.min() < _TINY:
                    sums = [s / largest for s in sums]
                    scale += np.log(largest)
            logs[at] = np.log(np.maximum(sums[-1], 1e-300)) + scale
        return logs

    def expected_pieces(self, words: dict[str, int], language: int) -> dict[int, float]:
        """How often each piece is expected in the words' segmentations, by forward and backward sums."""
        shares = self._shares[:, language].tolist()
        found: dict[int, float] = defaultdict(float)
        for word, n in words.items():
            word = _WORD_START + word
            ahead, behind = [1.0], [0.0] * len(word) + [1.0]
            steps = []
            for end in range(1, len(word) + 1):
                spans = [(start, self._rows[word[start:end]]) for start in range(max(0, end - self._longest), end)
                         if word[start:end] in self._rows]
                ahead.append(ahead[-1] * _UNKNOWN + sum(ahead[start] * shares[piece] for start, piece in spans))
                steps.append((end, spans))
            if ahead[-1] < _TINY:
                continue  # a word this unlikely teaches nothing about pieces
            for end, spans in reversed(steps):
                behind[end - 1] += behind[end] * _UNKNOWN
                for start, piece in spans:
                    share = shares[piece] * behind[end]
                    behind[start] += share
                    found[piece] += n * ahead[start] * share / ahead[-1]
        return found

    def _learn(self, tokens: set[str]) -> None:
        """Remember each token's row in the table of log-probabilities: the sum over its runs of letters."""
        runs = {t: [r for r in _LETTERS.findall(t) if r.isalpha()] for t in tokens}
        new = list({r for own in runs.values() for r in own if r not in self._known})
        several = [t for t, own in runs.items() if len(own) > 1]
        first = len(self._logs)
        self._known.update(zip(new, range(first, first + len(new)), strict=True))
        logs = np.vstack([self._logs, self.log_probabilities(new)])
        sums = np.array([logs[[self._known[r] for r in runs[t]]].sum(axis=0) for t in several])
        self._logs = np.vstack([logs, sums.reshape(-1, logs.shape[1])])
        for token, own in runs.items():
            if len(own) < 2:
                self._known[token] = self._known[own[0]] if own else 0
        self._known.update(zip(several, range(len(logs), len(self._logs)), strict=True))

    def classify(self, texts: list[str | None]) -> list[tuple[int, float] | None]:
        """Each text's language and that language's probability against the others; nothing without letters."""
        tokens = [(t or "").lower().split() for t in texts]
        rows = [list(map(self._known.get, own)) for own in tokens]
        new = {t for own, at in zip(tokens, rows, strict=True) if None in at
               for t, row in zip(own, at, strict=True) if row is None}
        full = len(self._known) + len(new) > _REMEMBERED
        if full:
            self._known, self._logs, new = {}, self._logs[:1], set().union(*tokens)
        if new:
            self._learn(new)
            rows = [list(map(self._known.get, own)) if full or None in at else at
                    for own, at in zip(tokens, rows, strict=True)]
        found: list[tuple[int, float] | None] = []
        for own in rows:
            at = np.array(own, np.int64)
            if not at.any():
                found.append(None)
                continue
            sums = self._logs[at].sum(axis=0)
            shares = np.exp(sums - sums.max())
            found.append((int(sums.argmax()), float(1 / shares.sum())))
        return found


def fit_languages(docs: DataFrame, pieces: list[str], per_language: int = 200,
                  rounds: int = 2) -> tuple[list[str], np.ndarray]:
    """The languages of `docs(text, lang)` and the expected counts of all pieces in each.

    Learns from about `per_language` documents of each language, picked by a
    hash of their text. Starts from equal piece probabilities within each
    length and improves them with expectation-maximisation.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces), 0))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))))
    number = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))
    picked = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    sample = keep(known.where(picked).select(number[F.col("lang")].alias("language"), words.alias("word")).groupBy(
        "language", "word").count()).repartition(docs.sparkSession.sparkContext.defaultParallelism)

    counts = np.repeat(np.array([[40.0 ** -len(p)] for p in pieces]) * 1e20, len(languages), axis=1)
    for _ in range(rounds):
        model = docs.sparkSession.sparkContext.broadcast((pieces, counts))

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            current, words = PieceModel(*model.value), defaultdict(dict)
            for batch in batches:
                for language, word, n in zip(*(batch[c].to_pylist() for c in ("language", "word", "count")), strict=True):
                    words[language][word] = n
            for language, own in words.items():
                found = current.expected_pieces(own, language)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.int32()), pa.array(list(found), pa.int32()),
                     pa.array(list(found.values()), pa.float64())], names=["language", "piece", "n"])

        # At most one row for each piece and language.
        rows = sample.mapInArrow(expect, "language int, piece int, n double").groupBy("language", "piece").agg(
            F.sum("n").alias("n")).collect()
        counts = np.zeros_like(counts)
        for r in rows:
            counts[r.piece, r.language] = r.n
    return languages, counts


def predict_languages(docs: DataFrame, pieces: list[str], **options) -> DataFrame:
    """Each document's language: doc_id, held_out, lang_pred and score.

    Learns from the documents with a language that aren't held out, and reads
    nothing but the text to predict. `score` is the language's probability
    against the other learned ones. A null text and one without letters get
    `und` and score 0, and so does every text if there is nothing to learn from.
    """
    languages, counts = fit_languages(docs.where(~held_out()).select("text", "lang"), pieces, **options)
    model = docs.sparkSession.sparkContext.broadcast((pieces, counts))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = PieceModel(*model.value)
        for batch in batches:
            found = [None] * len(batch)
            for at in range(0, len(batch) if languages else 0, _TEXTS_AT_ONCE):
                found[at:at + _TEXTS_AT_ONCE] = current.classify(batch["text"].slice(at, _TEXTS_AT_ONCE).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"],
                 pa.array([languages[f[0]] if f else UNDETERMINED for f in found], pa.string()),
                 pa.array([f[1] if f else 0.0 for f in found], pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
