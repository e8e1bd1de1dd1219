"""Topic health and consumer position reports against the DuckDB reference SQL."""

from __future__ import annotations

import pytest
from row_checks import assert_same_rows

from keyloom.plans import health as h
from keyloom.plans import health_sql as sql

CASES = [
    ("topic_partition_stats", h.query_topic_partition_stats, sql.TOPIC_PARTITION_STATS),
    ("offset_gaps", h.query_offset_gaps, sql.OFFSET_GAPS),
    ("landed_duplicates", h.query_landed_duplicates, sql.LANDED_DUPLICATES),
    ("late_records", h.query_late_records, sql.LATE_RECORDS),
    ("key_skew_report", h.query_key_skew_report, sql.KEY_SKEW_REPORT),
    ("consumer_lag", h.query_consumer_lag, sql.CONSUMER_LAG),
    ("resume_positions", h.query_resume_positions, sql.RESUME_POSITIONS),
    ("stream_tap", h.query_stream_tap, sql.STREAM_TAP),
    ("topic_read", h.query_topic_read, sql.TOPIC_READ),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_reports(spark, sf001, duck, name, query, reference):
    assert_same_rows(query(spark, sf001), duck(reference, sf001))


def test_latest_start_reads_nothing(spark, sf001):
    from keyloom.sources import landing

    assert h.topic_read(spark, [landing.table_path(sf001, "text_lines")], starting="latest").count() == 0
