"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.steps import map_batches

#: Labelled rows that a classifier is fitted on at most; beyond it, a sample by the hash of doc_id.
LABELLED_ROWS = 500_000


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its doc_id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def training_labels(labels: DataFrame, label: str, training: Column, most: int = LABELLED_ROWS) -> DataFrame:
    """doc_id and label (0 or 1) of the training rows, one for each document, ``most`` rows or about so many at most.

    Rows without doc_id or label are left out. Of several labels of a document the larger counts.
    """
    rows = labels.where(training & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    total = rows.count()
    if total > most:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < int(2**20 * most / total))
    return rows


def without_copies(documents: DataFrame, labels: DataFrame, keys: int = 8) -> DataFrame:
    """The labels whose documents resemble none of a smaller doc_id, so that a text copied a thousand times counts about once.

    The domain of five-word shingles is cut into ``keys`` parts. A document is left out if in any part
    its smallest shingle is that of an earlier labelled document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.utf8(batch.column("text"))
            data = ta.LOWER[data]
            starts, ends, word_offsets = ta.words(data, offsets)
            found, offsets = ta.shingles(ta.span_hashes(data, starts, ends), word_offsets, 5)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            for part in range(keys):
                here = found % np.uint64(keys) == part
                least = ta.reduced(np.minimum, found[here], np.concatenate([[0], np.cumsum(np.bincount(owner[here], minlength=batch.num_rows))]), np.uint64(0))
                some = pa.array(least > 0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()).filter(some), pa.array(least.view(np.int64)).filter(some)], ["doc_id", "key"])

    found = documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id")), "doc_id").transform(map_batches, run, "doc_id long, key long")
    first = found.groupBy("key").agg(F.min("doc_id").alias("first"))
    return labels.join(found.join(first, "key").where("first < doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
