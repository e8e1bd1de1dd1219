"""Passages that repeat across documents, found by the digests of content-defined chunks.

Texts are cut where their content says so; a passage is therefore cut alike wherever it stands, but for its
edges. Of all chunks with one digest the first stays, by doc_id and position. Neighbouring repeated chunks make a
passage; it counts from ``least`` characters on, so that short common lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.chunks import chunks
from keyloom.llm.steps import table

NORMAL = 32


def cut(documents: DataFrame) -> DataFrame:
    """doc_id, place (the chunk's number in its text), start and size in characters, and digest of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.utf8(batch.column("text"))
            cuts, places = chunks(data, offsets, NORMAL)
            characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            owner = np.repeat(np.arange(batch.num_rows), np.diff(places))
            starts = characters[cuts[:-1]] - characters[offsets[owner]]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()).take(pa.array(owner)), pa.array((np.arange(len(owner)) - places[owner]).astype(np.int32)),
                pa.array(starts.astype(np.int32)), pa.array(np.diff(characters[cuts]).astype(np.int32)), pa.array(ta.span_hashes(data, cuts[:-1], cuts[1:]).view(np.int64)),
            ], ["doc_id", "place", "start", "size", "digest"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, place int, start int, size int, digest long")


def repeated_passages(documents: DataFrame, least: int = 100) -> DataFrame:
    """doc_id, start and end (in characters, end exclusive) of each passage that repeats an earlier one, and the doc_ids that keep it.

    least: characters in repeated chunks that make a passage. Null and empty texts have no chunks. Equal
    texts repeat as a whole; rows that repeat a doc_id and its text count as one.
    """
    found = cut(documents)
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.max(F.struct("doc_id", "start")).alias("last"))
    first = first.where("kept <> last").select("digest", "kept")
    again = found.join(first, "digest").where("struct(doc_id, start) <> kept").select("doc_id", "place", "start", "size", F.col("kept.doc_id").alias("kept"))
    in_order = Window.partitionBy("doc_id").orderBy("place")
    again = again.distinct().withColumn("run", F.col("place") - F.dense_rank().over(in_order))
    passages = again.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max(F.expr("start + size")).alias("end"), F.array_sort(F.collect_set("kept")).alias("kept_in"))
    return passages.where(F.col("end") - F.col("start") >= least).drop("run")


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with these passages cut out of their texts."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    kept = F.expr("""concat_ws('', transform(sequence(0, size(spans)), i -> substring(text,
        if(i = 0, 1, spans[greatest(i - 1, 0)].end + 1),
        if(i = size(spans), char_length(text), spans[least(i, size(spans) - 1)].start) - if(i = 0, 0, spans[greatest(i - 1, 0)].end))))""")
    return documents.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept)).select(documents.columns)


def query_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of all documents that an earlier place already has."""
    return repeated_passages(table(spark, root, "documents"))
