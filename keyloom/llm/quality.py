"""Quality of texts by a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics. Both classes, good and poor texts, get a
mean and a covariance, which is shrunk towards the covariance of all rows; the Cholesky
factors are computed once. A text's score is the posterior of the good class: the difference of the two log
densities, each a squared Mahalanobis distance and a log determinant, and the log odds of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.labelled import fold, training_labels
from keyloom.llm.steps import stored, table

STATISTICS = ["words", "word_length", "upper", "symbols", "stops", "digits", "repeats", "bare", "lines"]
SHRINKAGE = 0.1
#: Added to every variance, for statistics that don't vary within a class.
RIDGE = 0.01
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,'-"))
_SYMBOL = (_BYTES < 128) & (_BYTES > 32) & ~_STOP & ~_DIGIT & ~_UPPER & ~((_BYTES >= 97) & (_BYTES <= 122))


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text: logarithms of counts and of shares. Texts without words get those of no words."""
    data, offsets = ta.utf8(texts)
    starts, ends, places = ta.words(data, offsets)
    size = np.maximum(np.diff(offsets), 1)
    words = np.diff(places)
    hashes = ta.span_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[places[:-1][words > 0]] = False
    bare = np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[data] | _STOP[data])])[np.stack([starts, ends])], axis=0)[0] == ends - starts if len(data) else again
    share = lambda mask, at, of: np.log(ta.reduced(np.add, mask.astype(np.int64), at) / np.maximum(of, 1) + 0.005)
    return np.stack([
        np.log1p(words), np.log1p(ta.reduced(np.add, ends - starts, places) / np.maximum(words, 1)),
        *(share(kind[data], offsets, size) for kind in (_UPPER, _SYMBOL, _STOP, _DIGIT)),
        share(again, places, words), share(bare, places, words), share(data == 10, offsets, size),
    ], axis=1)


def describe(documents: DataFrame) -> DataFrame:
    """doc_id and the text's statistics, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            found = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, found.T.copy())], ["doc_id", *STATISTICS])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


class Discriminant:
    """Means, Cholesky factors and priors of both classes."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray):
        """Of each class (0, 1): number of rows, sum of the vectors, sum of their outer products."""
        spread = lambda n, s, p: p / n - np.outer(s / n, s / n)
        n = np.maximum(counts, 1)
        pooled = spread(n.sum(), sums.sum(axis=0), products.sum(axis=0)) if counts.sum() else np.eye(sums.shape[1])
        self.means = sums / n[:, None]
        known = counts > len(pooled)  # a class of fewer rows takes the covariance of all
        shrunk = [(1 - SHRINKAGE) * spread(n[c], sums[c], products[c]) + SHRINKAGE * pooled if known[c] else pooled for c in (0, 1)]
        self.factors = [np.linalg.cholesky(s + RIDGE * np.eye(len(s))) for s in shrunk]
        self.priors = np.log((counts + 1) / (counts.sum() + 2))

    def score(self, vectors: np.ndarray) -> np.ndarray:
        density = [self.priors[c] - np.log(np.diag(f)).sum() - 0.5 * (np.linalg.solve(f, (vectors - self.means[c]).T) ** 2).sum(axis=0) for c, f in enumerate(self.factors)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(described: DataFrame, labels: DataFrame) -> Discriminant:
    """A discriminant from all rows of ``described`` that ``labels`` (doc_id, label) name. Only sums leave the executors."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = described.join(labels, "doc_id").groupBy("label").agg(
        F.count("*").alias("n"), *(F.sum(s).alias(f"s{i}") for i, s in enumerate(STATISTICS)),
        *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs),
    ).collect()
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in rows:
        counts[row.label] = row.n
        sums[row.label] = [row[f"s{i}"] for i in range(d)]
        for i, j in pairs:
            products[row.label, i, j] = products[row.label, j, i] = row[f"p{i}_{j}"]
    return Discriminant(counts, sums, products)


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score, from 0 to 1: how likely the text is a good one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.stack([batch.column(s).to_numpy() for s in STATISTICS], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(vectors))], ["doc_id", "score"])

    return described.mapInArrow(run, "doc_id long, score double")


def query_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learnt from labelled documents of four folds in five; the fifth is held out."""
    described = stored(describe(table(spark, root, "documents")), "statistics")
    model = fit(described, training_labels(table(spark, root, "labels"), "quality", fold(5) != 0))
    return score(described, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
