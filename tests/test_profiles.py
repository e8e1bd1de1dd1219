"""Profile changelog and enrichment jobs against the DuckDB reference SQL and a scripted scenario."""

from __future__ import annotations

import pytest
from row_checks import assert_same_rows, rows_of
from pyspark.sql import functions as F

from keyloom.plans import profiles as pf
from keyloom.plans import profiles_sql as sql
from keyloom.sources import landing
from keyloom.sources.topics import ENVELOPE_SCHEMA

ONE_TABLE = [
    ("changelog_table", pf.changelog_table, sql.CHANGELOG_TABLE),
    ("lookup_table", lambda df: pf.lookup_table(df, F.lit("2026-03-05T12:00:00Z").cast("timestamp")), sql.LOOKUP_TABLE),
    ("compact_topic", pf.compact_topic, sql.COMPACT_TOPIC),
    ("profile_validity", pf.profile_validity, sql.PROFILE_VALIDITY),
    ("deleted_users", pf.deleted_users, sql.DELETED_USERS),
    ("table_count", pf.table_count, sql.TABLE_COUNT),
]
TWO_TABLES = [
    ("lookup_join_left", lambda p, u: pf.lookup_join_final(p, u, "left"), sql.LOOKUP_JOIN_LEFT),
    ("lookup_join_inner", lambda p, u: pf.lookup_join_final(p, u, "inner"), sql.LOOKUP_JOIN_INNER),
    ("purchase_enrichment_left", pf.purchase_enrichment_left, sql.PURCHASE_ENRICHMENT_LEFT),
    ("purchase_enrichment_inner", pf.purchase_enrichment_inner, sql.PURCHASE_ENRICHMENT_INNER),
    ("purchases_per_user", pf.purchases_per_user, sql.PURCHASES_PER_USER),
    ("orphan_purchases", pf.orphan_purchases, sql.ORPHAN_PURCHASES),
    ("enrichment_drift", pf.enrichment_drift, sql.ENRICHMENT_DRIFT),
    ("tier_revenue", pf.tier_revenue, sql.TIER_REVENUE),
]


@pytest.mark.parametrize("name,job,reference", ONE_TABLE, ids=[c[0] for c in ONE_TABLE])
def test_profile_jobs(spark, sf001, duck, name, job, reference):
    src = landing.topic_table(spark, sf001, "user_profiles")
    assert_same_rows(job(src), duck(reference, sf001))


@pytest.mark.parametrize("name,job,reference", TWO_TABLES, ids=[c[0] for c in TWO_TABLES])
def test_enrichment_jobs(spark, sf001, duck, name, job, reference):
    purchases = landing.topic_table(spark, sf001, "user_purchases")
    profiles = landing.topic_table(spark, sf001, "user_profiles")
    assert_same_rows(job(purchases, profiles), duck(reference, sf001))


def test_scripted_join_scenario(spark):
    """Profile changes and purchases interleaved in time; arrival and final views differ."""
    script = [
        (1, "user", "aa", "A1"), (2, "purchase", "aa", "p1"), (3, "purchase", "dd", "p2"),
        (4, "user", "aa", "A2"), (5, "purchase", "aa", "p3"), (6, "purchase", "bb", "p4"),
        (7, "user", "bb", "B1"), (8, "purchase", "bb", "p5"), (9, "user", "bb", None),
        (10, "user", "cc", "C1"), (11, "user", "cc", None), (12, "purchase", "cc", "p6"),
    ]

    def side(name, topic):
        rows = [(k, v, topic, 0, seq, None) for seq, s, k, v in script if s == name]
        df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
        return df.withColumn("timestamp", F.timestamp_micros(F.col("offset") * 10_000_000))

    users, purchases = side("user", "user-table"), side("purchase", "user-purchases")
    left = dict(rows_of(pf.purchase_enrichment_left(purchases, users), ["purchase", "value"]))
    assert left["p1"] == "Purchase=p1,UserInfo=[A1]"
    assert left["p2"] == "Purchase=p2,UserInfo=null"
    assert left["p5"] == "Purchase=p5,UserInfo=[B1]"
    assert left["p6"] == "Purchase=p6,UserInfo=null"
    assert len(left) == 6
    assert pf.purchase_enrichment_inner(purchases, users).count() == 3
    assert pf.lookup_join_final(purchases, users, "inner").count() == 2
    assert pf.lookup_join_final(purchases, users, "left").count() == 6


def test_customer_summary_and_erasure(spark):
    """Made-up users: aa is current, bb deleted after a purchase, cc never had a profile."""

    def topic(name, rows):
        df = spark.createDataFrame([(k, v, name, 0, i, None) for i, (k, v) in enumerate(rows)], ENVELOPE_SCHEMA)
        df = df.withColumn("timestamp", F.timestamp_micros(F.col("offset") * 1_000_000))
        return df.union(df)

    users = topic("user-table", [("aa", "name=A,tier=Gold"), ("bb", "name=B"), ("bb", None), ("aa", " name=A ,tier=GOLD,city=X ")])
    bought = topic("user-purchases", [("aa", "item=i,qty=2,price=1.50"), ("aa", "qty=1,price=1.505"), ("bb", "qty=1,price=1"), ("cc", "qty=1,price=1")])
    assert rows_of(pf.customer_summary(bought, users)) == [("aa", "A ", "gold", "X", 2, 3.0, 1_000_000)]
    purchases, profiles = pf.without_deleted_users(bought, users)
    assert rows_of(purchases, ["offset", "key"]) == [(0, "aa"), (1, "aa"), (3, "cc")]
    assert rows_of(profiles, ["offset", "key"]) == [(0, "aa"), (2, "bb"), (3, "aa")]
