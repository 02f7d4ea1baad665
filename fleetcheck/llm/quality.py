"""Document quality by a regularised quadratic discriminant over statistics of whole texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetcheck.llm.labels import held_out

_FEATURES = 12
_USUAL_CHARS = 10


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes(".,;:!?")
_SYMBOLS = _bytes("#$%&*+/<=>@[]^_`{|}~\\")
#: ASCII letters, and the first bytes of all longer characters.
_LETTERS = _CAPITALS | _bytes("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)


def text_statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text: logarithms of sizes, and logits of shares.

    Sizes are the number of words and the mean length of words and lines.
    Shares are those of letters, capitals, digits, symbols and sentence marks
    among characters, of different words, of the most common word and of words
    of one or two characters among words, and of repeated lines among lines.
    Characters beyond ASCII count as letters.
    """
    raw = (text or "").encode()
    found = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = Counter(raw.split()), [line for line in raw.split(b"\n") if line.strip()]
    n, n_words, n_lines = int(found.sum() - found[0x80:0xC0].sum()), words.total(), len(lines)

    def logit(part: int, whole: int, usual: float) -> float:
        # A short text says little, so its shares start from usual ones.
        return float(np.log((part + _USUAL_CHARS * usual) / (max(0, whole - part) + _USUAL_CHARS * (1 - usual))))

    return [
        float(np.log1p(n_words)), float(np.log1p(n / (n_words + 1))), float(np.log1p(n_words / (n_lines + 1))),
        *(logit(int(found[kind].sum()), n, usual) for kind, usual in (
            (_LETTERS, 0.8), (_CAPITALS, 0.03), (_DIGITS, 0.01), (_SYMBOLS, 0.005), (_MARKS, 0.03))),
        logit(len(words), n_words, 0.7), logit(max(words.values(), default=0), n_words, 0.05),
        logit(sum(c for w, c in words.items() if len(w) < 3), n_words, 0.2),
        logit(n_lines - len(set(lines)), n_lines, 0.05)]


class QuadraticDiscriminant:
    """Gaussian classes with shrunken covariances; scores compare their log-densities."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = 0.3):
        """Takes each class's number of rows, their sum, and the sum of their outer products."""
        pooled = sum(s - np.outer(m, m) / n for n, m, s in zip(counts, sums, squares, strict=True)) / counts.sum()
        self._classes = []
        for n, total, square in zip(counts, sums, squares, strict=True):
            mean = total / n
            # The class covariance moves towards the pooled one, and a little towards equal variances.
            own = (1 - shrinkage) * (square / n - np.outer(mean, mean)) + shrinkage * pooled
            own += 1e-3 * np.eye(len(mean)) * max(np.trace(pooled) / len(mean), 1e-6)
            factor = np.linalg.cholesky(own)
            self._classes.append((np.log(n / counts.sum()) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1: each class's log-density is that of its Mahalanobis distance."""
        bad, good = (log - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for log, mean, inverse in self._classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def _add_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class's sum of x x' over a task's rows, where x is 1 followed by the statistics."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        quality = batch["quality"].to_numpy()
        x = np.array(batch["statistics"].to_pylist(), float).reshape(len(quality), -1)
        x = np.hstack([np.ones((len(x), 1)), x])
        for c in np.unique(quality):
            sums[int(c)] = sums.get(int(c), 0) + x[quality == c].T @ x[quality == c]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()),
         pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.float64()))], names=["quality", "products"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """The model for `docs(doc_id, text)` with `labels(doc_id, quality)`; none if a class has no rows.

    Held-out documents and labels other than 0 and 1 are left out. Texts are
    measured where they lie, and only their statistics meet the labels.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.where(~held_out()).select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, statistics array<double>")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    products = measured.join(known, "doc_id").select("quality", "statistics").mapInArrow(
        _add_products, "quality int, products array<double>")
    # Summed place by place, so the driver gets one small matrix for each class.
    total = np.zeros((2, (_FEATURES + 1) ** 2))
    places = products.select("quality", F.posexplode("products")).groupBy("quality", "pos").agg(F.sum("col").alias("n"))
    for r in places.collect():
        total[r.quality, r.pos] = r.n
    total = total.reshape(2, _FEATURES + 1, _FEATURES + 1)
    if not total[:, 0, 0].all():
        return None
    return QuadraticDiscriminant(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def score_quality(docs: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """The documents' columns in a struct `doc`, and `score`: how likely each is of good quality, from 0 to 1.

    Reads nothing but the text; a null text counts as empty. Without a model
    every score is 1, so that nothing is rejected for want of labels.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch["doc"].field("text")]).reshape(-1, _FEATURES)
            scores = model.score(rows) if model else np.ones(len(rows))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(scores)], names=["doc", "score"])

    whole = docs.select(F.struct("*").alias("doc"))
    return whole.mapInArrow(score, StructType([*whole.schema, StructField("score", DoubleType())]))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score at least `least`."""
    return score_quality(docs, fit_quality(docs, labels)).where(F.col("score") >= least).select("doc.*")
