"""The stream tap reports per-batch counts as observed metrics and passes records through."""

from __future__ import annotations

import os

from keyloom.sources.topics import ENVELOPE_SCHEMA
from keyloom.streaming import jobs


def test_tap_reports_counts(spark, sf001, tmp_path):
    stream = (
        spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", "post_feed.parquet").parquet(sf001)
    )
    tapped = jobs.tap(stream, "feed_tap")
    out = os.path.join(str(tmp_path), "out")
    q = (
        tapped.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", os.path.join(str(tmp_path), "ckpt"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    metrics = [p.observedMetrics.get("feed_tap") for p in q.recentProgress if p.observedMetrics]
    rows = spark.read.parquet(os.path.join(sf001, "post_feed.parquet"))
    assert sum(m["rows"] for m in metrics) == rows.count()
    assert spark.read.parquet(out).count() == rows.count()
