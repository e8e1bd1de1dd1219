"""Transaction jobs against the DuckDB reference SQL and hand-made records."""

from __future__ import annotations

import pytest
from row_checks import assert_same_rows, rows_of
from pyspark.sql import functions as F

from keyloom import session
from keyloom.plans import transactions as tx
from keyloom.plans import transactions_sql as sql
from keyloom.sources import landing
from keyloom.sources.topics import ENVELOPE_SCHEMA

CASES = [
    ("account_balance", tx.account_balance, sql.ACCOUNT_BALANCE),
    ("keyed_aggregate", tx.keyed_aggregate, sql.KEYED_AGGREGATE),
    ("transactions_decode", tx.transactions_table, sql.TRANSACTIONS_DECODE),
    ("transaction_rejects", tx.transaction_rejects, sql.TRANSACTION_REJECTS),
    ("running_aggregate", tx.running_aggregate, sql.RUNNING_AGGREGATE),
    ("lowest_running_balance", tx.lowest_running_balance, sql.LOWEST_RUNNING_BALANCE),
    ("out_of_order_transactions", tx.out_of_order_transactions, sql.OUT_OF_ORDER_TRANSACTIONS),
    ("table_to_json", tx.table_to_json, sql.TABLE_TO_JSON),
    ("balance_sample", tx.balance_sample, sql.BALANCE_SAMPLE),
    ("generate_transactions", tx.generate_transactions, sql.GENERATE_TRANSACTIONS),
    ("topic_replay", tx.topic_replay, sql.TOPIC_REPLAY),
    ("topic_replay_from_time", tx.topic_replay_from_time, sql.TOPIC_REPLAY_FROM_TIME),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, job, reference):
    session.ensure_conf(spark)
    src = landing.topic_table(spark, sf001, "bank_transactions")
    assert_same_rows(job(src), duck(reference, sf001))


def test_balance_as_of(spark, sf001, duck):
    src = landing.topic_table(spark, sf001, "bank_transactions")
    got = tx.balance_as_of(src, F.lit("2026-03-05T00:00:00Z").cast("timestamp"))
    assert_same_rows(got, duck(sql.BALANCE_AS_OF, sf001))


def _records(spark, rows):
    data = [(k, v, "bank-tx", 0, i, None) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA).withColumn(
        "timestamp", F.lit("2026-03-02T00:00:00Z").cast("timestamp")
    )


def test_balance_rules_on_hand_made_records(spark):
    session.ensure_conf(spark)
    df = _records(
        spark,
        [
            ("a", '{"name":"a","amount":100,"time":"2024-01-02T10:00:00.000Z"}'),
            ("a", '{"name":"other","amount":50,"time":"2024-01-01T11:00:00.000Z"}'),
            ("b", '{"name":"b","amount":5.9,"time":"2024-01-01T00:00:00.123900Z"}'),
            ("b", '{"name":"b","amount":"7","time":"2024-01-01T00:00:00.000Z"}'),
            ("c", '{"name":"c","amount":null,"time":"1969-12-31T00:00:00.000Z"}'),
            ("d", '{"name":"d","amount":2147483647,"time":"2024-01-01T00:00:00.000Z"}'),
            ("d", '{"name":"d","amount":1,"time":"2024-01-01T00:00:00.000Z"}'),
            (None, '{"name":"e","amount":9,"time":"2024-01-01T00:00:00.000Z"}'),
            ("f", '{"name":"f","time":"2024-01-01T00:00:00.000Z"}'),
            ("g", '{"name":"g","amount":true,"time":"2024-01-01 00:00:00"}'),
            ("g", '{"name":"g","amount":-3.9,"time":"2024-02-30T00:00:00Z"}'),
            ("h", '{"name":"h","amount":true,"amount":-2,"time":"2024-01-01T00:00:00Z"}'),
            ("i", None),
            ("j", '{"name":"j","amount":'),
        ],
    )
    got = {r["key"]: r for r in tx.account_balance(df).collect()}
    assert set(got) == {"a", "b", "c", "d", "h"}
    assert (got["a"]["count"], got["a"]["balance"]) == (2, 150)
    assert (got["b"]["count"], got["b"]["balance"]) == (2, 12)
    assert (got["c"]["count"], got["c"]["balance"]) == (1, 0)
    assert got["d"]["balance"] == 2147483648
    assert got["h"]["balance"] == -2
    js = {r["key"]: r["value"] for r in tx.balance_json(tx.account_balance(df)).collect()}
    assert js["a"] == '{"count":2,"balance":150,"time":"2024-01-02T10:00:00Z"}'
    assert js["b"] == '{"count":2,"balance":12,"time":"2024-01-01T00:00:00.123Z"}'
    assert js["c"] == '{"count":1,"balance":0,"time":"1970-01-01T00:00:00Z"}'
    reasons = {r["offset"]: r["reason"] for r in tx.transaction_rejects(df).collect()}
    assert reasons == {8: "missing_amount", 9: "bad_time", 10: "bad_time", 12: "null_value", 13: "malformed_json"}


def test_running_history_spans_chunks(spark):
    """A key whose records cross several offset chunks keeps one running balance."""
    session.ensure_conf(spark)
    rows = [("k", 0, o, '{"amount":1,"time":"2024-01-01T00:00:00Z"}') for o in range(0, 400_000, 997)]
    data = [(k, v, "bank-tx", p, o, None) for k, p, o, v in rows]
    df = spark.createDataFrame(data, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())
    hist = tx.running_aggregate(df.unionByName(df.limit(5)))
    counts = [r["count"] for r in hist.orderBy("offset").collect()]
    assert counts == list(range(1, len(rows) + 1))


def test_quantiles_within_rank_error(spark, sf001):
    session.ensure_conf(spark)
    src = landing.topic_table(spark, sf001, "bank_transactions")
    amounts = sorted(r[0] for r in tx.decoded_accepted(src, skip_null_keys=False).select("amount").collect())
    n = len(amounts)
    for q, a in rows_of(tx.approx_amount_quantiles(src), ["quantile", "amount"]):
        below = sum(1 for x in amounts if x < a)
        at_or_below = sum(1 for x in amounts if x <= a)
        assert below - 0.001 * n <= q * n <= at_or_below + 0.001 * n


def test_sample_is_seeded_and_about_one_percent(spark):
    keys = spark.range(200_000).select(F.format_string("AC%012d", "id").alias("key"))
    pick = tx.sample_keys(F.col("key"), 7, 0.01)
    first = {r[0] for r in keys.where(pick).collect()}
    again = {r[0] for r in keys.repartition(13).where(pick).collect()}
    other = {r[0] for r in keys.where(tx.sample_keys(F.col("key"), 8, 0.01)).collect()}
    assert first == again
    assert 1_700 <= len(first) <= 2_300
    assert first != other


def test_generated_transactions_follow_their_ranges(spark, sf001):
    src = landing.topic_table(spark, sf001, "bank_transactions")
    gen = tx.generate_transactions(src, seed=3)
    rows = gen.collect()
    keys = src.where("key IS NOT NULL").select("key").distinct().count()
    assert len(rows) == 10 * keys
    anchor = F.lit("2026-03-09T00:00:00Z").cast("timestamp")
    bad = gen.where(
        (F.col("amount") < 0) | (F.col("amount") > 999) | (F.col("time") > anchor)
        | (F.col("time") <= anchor - F.expr("INTERVAL 24 HOURS")) | (F.second("time") != 0)
        | ~F.col("value").rlike(r'^\{"name":"[^"]+","amount":\d+,"time":"\d{4}-\d\d-\d\dT\d\d:\d\d:00\.000Z"\}$')
    )
    assert bad.count() == 0
    assert rows_of(gen) == rows_of(tx.generate_transactions(src.repartition(7), seed=3))
    assert rows_of(gen, ["amount"]) != rows_of(tx.generate_transactions(src, seed=4), ["amount"])
