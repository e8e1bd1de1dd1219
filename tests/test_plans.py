"""Physical plans: predicates reach the scan, scans read only needed columns, no Python in batch plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyloom import session
from keyloom.plans import colors, health, posts, profiles, transactions, words
from keyloom.sources import landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH = [
    transactions.query_keyed_aggregate,
    transactions.query_running_aggregate,
    transactions.query_out_of_order_transactions,
    words.query_line_tokens,
    colors.query_color_count_history,
    colors.query_user_color_history,
    profiles.query_profile_validity,
    profiles.query_purchases_per_user,
    posts.query_track_terms,
    posts.query_json_to_map,
    health.query_offset_gaps,
    health.query_late_records,
]


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_in_batch_plans(spark, sf001, query):
    session.ensure_conf(spark)
    text = plan_of(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_record_time_predicate_reaches_the_scan(spark, sf001):
    src = landing.topic_table(spark, sf001, "bank_transactions")
    df = transactions.balance_as_of(src, F.lit("2026-03-05T00:00:00Z").cast("timestamp"))
    text = plan_of(df)
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in text


def test_replay_reads_one_partition_with_a_group_limit(spark, sf001):
    df = transactions.query_topic_replay(spark, sf001)
    text = plan_of(df)
    assert "EqualTo(partition,0)" in text and "GreaterThanOrEqual(offset,15)" in text
    assert "WindowGroupLimit [offset#" in text and "Partial" in text
    assert "WindowGroupLimit" in text


def test_word_count_scan_reads_only_the_line_and_position(spark, sf001):
    src = landing.topic_table(spark, sf001, "text_lines")
    text = plan_of(words.word_count(src))
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in text


def test_decoding_is_not_repeated_in_a_pushed_filter(spark, sf001):
    session.ensure_conf(spark)
    src = landing.topic_table(spark, sf001, "bank_transactions")
    assert optimized(transactions.account_balance(src)).count("parseJson") == 1
    assert optimized(posts.filter_followers(landing.topic_table(spark, sf001, "post_feed"))).count("parseJson") == 1


def test_skewed_key_is_scanned_in_several_chunks(spark, sf001):
    """The hot account's history is split by offset chunks, so no single task holds it."""
    session.ensure_conf(spark)
    from keyloom.operators import scans

    src = landing.topic_table(spark, sf001, "bank_transactions")
    hot = src.groupBy("key").count().orderBy(F.col("count").desc()).first()["key"]
    chunks = src.where(F.col("key") == hot).select(*[c.alias(f"c{i}") for i, c in enumerate(scans.offset_chunks(bits=8))])
    assert chunks.distinct().count() > 1
