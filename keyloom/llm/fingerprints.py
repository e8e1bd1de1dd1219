"""Fingerprints of documents that stay alike when a text is edited.

A text is cut into content-defined chunks. Its fingerprint is the set of their digests, each with the
chunk's length: 12 and 2 hexadecimal digits a chunk, in order. Two fingerprints are as alike as the chunks they share are long, measured against the
shorter of the two texts (containment).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.chunks import chunks
from keyloom.llm.steps import table

NORMAL = 48


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text as sorted numbers of 56 bits: a digest of 48 and the length below it. An empty text has none."""
    data, offsets = ta.utf8(texts)
    cuts, places = chunks(data, offsets, NORMAL)
    found = ta.span_hashes(data, cuts[:-1], cuts[1:]) >> np.uint64(16) << np.uint64(8) | np.diff(cuts).astype(np.uint64)
    found, places = ta.distinct(found, places)
    return [found[a:b] for a, b in zip(places[:-1], places[1:])]


def text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 1:].tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The length of the chunks that both have, as a share of the shorter one's: 1 for equal texts, 0 if one of two is empty."""
    length = lambda x: int((x & np.uint64(255)).sum())
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return length(np.intersect1d(a, b, assume_unique=True)) / min(length(a), length(b))


def with_follower(documents: DataFrame) -> DataFrame:
    """Rows in blocks by doc_id, each block in order and closed by a copy of the next block's first row (``guard``).

    So every row finds its follower in its own task; the last row's is the first. The blocks are cut at quantiles
    of doc_id; texts are shuffled once.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("place"))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.select(F.col("place").cast("double")).approxQuantile("place", [i / blocks for i in range(1, blocks)], 0.1 / blocks)))
    cut = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="number", outputCol="block")
    rows = cut.transform(rows.withColumn("number", F.col("place").cast("double"))).drop("number")
    firsts = sorted((r.block, r.place) for r in rows.groupBy("block").agg(F.min("place").alias("place")).collect())
    guards = [(place, firsts[n - 1][0]) for n, (_, place) in enumerate(firsts)]
    guards = F.broadcast(spark.createDataFrame(guards, "place long, before double"))
    both = rows.join(guards, "place", "left").withColumn("to", F.explode(F.expr("if(before IS NULL, array(struct(block AS block, false AS guard)), array(struct(block AS block, false AS guard), struct(before AS block, true AS guard)))")))
    return both.select("doc_id", "text", "place", "to.block", "to.guard").repartition("block").sortWithinPartitions("block", "guard", "place", "text")


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of each text with its last quarter replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. The next document is that of the
    next larger doc_id, after the last one the first; rows of one doc_id follow each other by text, and null
    comes first. A null text counts as empty: its fingerprint is an empty string, and it is like other empty texts only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in ta.slices(batches):
            batch = pa.concat_batches([last, batch]) if last is not None else batch
            last = batch.slice(batch.num_rows - 1)
            texts, own = batch.column("text").to_pylist(), fingerprints(batch.column("text"))
            asked = [i for i, guard in enumerate(batch.column("guard").to_pylist()[:-1]) if not guard]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in asked]
            changed = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(asked, pa.int64())), pa.array([len(texts[i]) for i in asked], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([text(own[i]) for i in asked], pa.string()), pa.array([text(x) for x in changed], pa.string()),
                pa.array([likeness(own[i], x) for i, x in zip(asked, changed)], pa.float64()), pa.array([likeness(own[i], own[i + 1]) for i in asked], pa.float64()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    if documents.isEmpty():
        ordered = documents.select("doc_id", "text", F.lit(True).alias("guard"))
    else:
        ordered = with_follower(documents).select("doc_id", "text", "guard")
    return ordered.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def query_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of their edited texts and of the next documents."""
    return compare_edited(table(spark, root, "documents"))
