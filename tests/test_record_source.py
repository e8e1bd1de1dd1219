"""Streams bounded by records: batches end inside files, and a restart goes on there."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from keyloom.sources.documents import DocumentTable
from keyloom.streaming import jobs


def land(spark, folder, name, offsets, time):
    """One file with a record for each offset, of several row groups if it is long."""
    rows = spark.range(offsets.start, offsets.stop, numPartitions=1).select(
        F.lit(None).cast("string").alias("key"),
        F.format_string('{"id_str": "%d", "user": {"followers_count": 5000}}', "id").alias("value"),
        F.lit("posts").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        (F.lit("2026-03-02 00:00:00").cast("timestamp") + F.expr("make_dt_interval(0, 0, 0, id)")).alias("timestamp"),
    )
    rows.write.option("parquet.block.row.count.limit", 70).parquet(f"{folder}-{name}")
    file = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.utime(f"{folder}-{name}/{file}", (time, time))
    os.replace(f"{folder}-{name}/{file}", f"{folder}/{name}.parquet")


def test_batches_hold_at_most_so_many_records(spark, tmp_path):
    topic = str(tmp_path / "topic")
    sizes = {}

    def run(stop_at=None):
        def written(batch):
            if batch == stop_at:
                raise RuntimeError("stopped after the write")

        query = jobs.start_post_indexing(
            spark, topic, str(tmp_path / "index"), str(tmp_path / "rejects"), str(tmp_path / "checkpoint"), on_batch_written=written, state_partitions=2
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            assert stop_at is not None
        sizes.update({p.batchId: p.numInputRows for p in query.recentProgress if p.numInputRows})
        return {int(r.doc_id) for r in DocumentTable(spark, str(tmp_path / "index")).read().collect()}

    land(spark, topic, "b", range(0, 180), 1_700_000_100)
    assert run(stop_at=1) == set(range(100))
    assert run() == set(range(180))
    land(spark, topic, "c", range(180, 200), 1_700_000_200)
    land(spark, topic, "a", range(200, 235), 1_700_000_050)  # landed late, with an earlier time
    assert run() == set(range(235))
    assert max(sizes.values()) == 50 and len(sizes) == 6
    assert run() == set(range(235)) and len(sizes) == 6  # nothing has landed, so nothing is read


def test_small_batches_share_one_decoding(spark, tmp_path, capsys):
    """The stream itself decodes the posts, once for both outputs, so no batch has to set up the rules again."""
    topic = str(tmp_path / "topic")
    land(spark, topic, "a", range(0, 60), 1_700_000_100)
    query = jobs.start_post_indexing(spark, topic, str(tmp_path / "index"), str(tmp_path / "rejects"), str(tmp_path / "checkpoint"), state_partitions=2)
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("parseJson") == 1
    assert DocumentTable(spark, str(tmp_path / "index")).read().count() == 60
