"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of the whole text. Class
covariances shrink towards their shared average and towards its diagonal. A
document's score is the posterior probability that follows from the difference
of the two log densities, computed from cached Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import slices, stored

# Classes of UTF-8 bytes whose share of a text is a statistic of its own.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"-()",
    "mark": b"!|#$%&*+/<=>@[\\]^_`{}~",
}
STATISTICS = [*BYTE_CLASSES, "longest_repeat", "repeated_words", "common_word", "word_length"]


def statistics_of(text: str | None) -> list[float]:
    """Transformed statistics of one whole text, in the order of ``STATISTICS``.

    Shares are square roots, which evens out their variance. An empty text has
    the statistics of one plain word, so that it is judged as neutral.
    """
    data = (text or "a").encode()
    words = data.split() or [b"a"]
    size = len(data)
    shares = [(size - len(data.translate(None, chars))) / (size + 40) for chars in BYTE_CLASSES.values()]
    runs = best = 0
    for last, word in zip(words, words[1:]):
        runs = runs + 1 if word == last else 0
        if runs > best:
            best = runs
    counts = Counter(words)
    n = len(words)
    expected = n ** 0.85
    return [*np.sqrt(shares), np.log1p(best), np.log((1 + n - len(counts)) / (1 + n - min(n, expected))),
            (max(counts.values()) / (n + 20)) ** 0.5, np.log((60 + sum(map(len, words))) / (10 + n))]


@dataclass
class Discriminant:
    """Per class (0, then 1): mean, Cholesky factor of the inverse covariance, and log weight."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray,
            shared: float = 0.3, diagonal: float = 0.1) -> Discriminant:
        """From each class's row count, sum and sum of outer products."""
        means = sums / counts[:, None]
        own = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), own, 1)
        whiten, offsets = [], []
        for count, cov in zip(counts, own):
            cov = (1 - shared) * cov + shared * pooled
            cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(cov))
            factor = np.linalg.cholesky(cov)
            whiten.append(np.linalg.inv(factor))
            offsets.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())
        return cls(means, np.array(whiten), np.array(offsets))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1."""
        logs = [o - 0.5 * (((rows - m) @ w.T) ** 2).sum(1)
                for m, w, o in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        stats = [statistics_of(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(STATISTICS)
    total = np.zeros((2, 1 + width + width * width))
    for batch in batches:
        rows = batch["stats"].flatten().to_numpy().reshape(-1, width)
        good = batch["label"].to_numpy().astype(bool)
        for label, part in enumerate((rows[~good], rows[good])):
            total[label] += np.r_[len(part), part.sum(0), (part.T @ part).ravel()]
    yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(list(total))], ["label", "moments"])


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, stats) for every document, stored for the passes that follow."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return stored(rows.mapInArrow(_measure, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>"))


def train(stats: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id") -> Discriminant | None:
    """Fit on all labelled documents; None if one of the classes has no row."""
    known = labels.select(F.col(f"`{doc_id}`").alias("of"), F.col(f"`{label}`").cast("int").alias("label"))
    rows = stats.join(known.filter("label in (0, 1)"), F.col("id") == F.col("of")).select("stats", "label")
    parts = rows.mapInArrow(_moments, "label long, moments array<double>")
    width = len(STATISTICS)
    sums = parts.select("label", F.posexplode("moments")).groupBy("label", "pos").agg(F.sum("col").alias("x"))
    moments = np.zeros((2, 1 + width + width * width))
    for row in sums.collect():
        moments[row["label"], row["pos"]] = row["x"]
    counts = moments[:, 0]
    if not counts.all():
        return None
    return Discriminant.fit(counts, moments[:, 1:1 + width], moments[:, 1 + width:].reshape(2, width, width))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.7,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text for quality: the id column, score (0 to 1) and predicted (0 or 1).

    ``labels`` holds the training rows (the id column, ``label`` 0 or 1; other
    labels are ignored). Only the text is an input of the score. Null and empty
    texts score as one neutral word. Repeated rows are scored each. If a class
    has no labelled document, every score is 0.5.
    """
    stats = document_statistics(docs, doc_id, text)
    model = train(stats, labels, label, doc_id)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["stats"].flatten().to_numpy().reshape(batch.num_rows, -1)
            found = model.scores(rows) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found)], ["id", "score"])

    scored = stats.mapInArrow(score, f"id {stats.schema['id'].dataType.simpleString()}, score double")
    predicted: Column = (F.col("score") >= threshold).cast("int")
    return scored.select(F.col("id").alias(doc_id), "score", predicted.alias("predicted"))


def keep_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.7,
                 doc_id: str = "doc_id", text: str = "text", sample: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns.

    Learns from up to ``sample`` labelled documents, chosen by a hash of their id.
    Texts are judged where they are read, so nothing is shuffled. If a class has
    no labelled document, every row stays.
    """
    chosen = (labels.filter(F.col(f"`{label}`").isin(0, 1) & F.col(f"`{doc_id}`").isNotNull())
              .orderBy(F.xxhash64(doc_id), doc_id).limit(sample))
    known = docs.join(F.broadcast(chosen.select(doc_id)), doc_id, "left_semi")
    model = train(document_statistics(known, doc_id, text), chosen, label, doc_id)
    if model is None:
        return docs
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(np.array([statistics_of(t) for t in batch[at].to_pylist()]))
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
