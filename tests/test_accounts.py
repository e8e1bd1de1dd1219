"""Statements, unusual amounts and the replay without overdrafts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from row_checks import assert_same_rows, rows_of

from keyloom import session
from keyloom.plans import accounts, accounts_sql
from keyloom.sources.topics import ENVELOPE_SCHEMA


@pytest.mark.parametrize(
    "job,reference",
    [
        (accounts.query_account_statements, accounts_sql.ACCOUNT_STATEMENTS),
        (accounts.query_unusual_transactions, accounts_sql.UNUSUAL_TRANSACTIONS),
        (accounts.query_statement_corrections, accounts_sql.STATEMENT_CORRECTIONS),
    ],
)
def test_jobs_equal_reference_sql(spark, sf001, duck, job, reference):
    assert_same_rows(job(spark, sf001), duck(reference, sf001))


def transactions(spark, rows):
    """rows: key, amount and day; they land in this order, the first one twice."""
    session.ensure_conf(spark)
    rows = [(k, f'{{"amount":{a},"time":"{d}T10:00:00Z"}}', "bank-tx", 0, i, None) for i, (k, a, d) in enumerate(rows)]
    return spark.createDataFrame([*rows, rows[0]], ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_late_transaction_counts_on_its_own_day(spark):
    df = transactions(spark, [("a", 5, "2024-01-02"), ("a", -9, "2024-01-03"), ("a", 7, "1969-12-31"), ("b", 1, "2024-01-02")])
    got = [(k, str(d), *rest) for k, d, *rest in (tuple(r) for r in accounts.account_statements(df).orderBy("key", "day").collect())]
    assert got == [
        ("a", "1969-12-31", 1, 0, 7, 0, 7), ("a", "2024-01-02", 1, 7, 5, 0, 12), ("a", "2024-01-03", 1, 12, 0, -9, 3),
        ("b", "2024-01-02", 1, 0, 1, 0, 1),
    ]


def test_unusual_amounts(spark):
    """Nine equal amounts and one other: the spread is 0, so the other one is unusual. Account b has too few records."""
    df = transactions(spark, [("a", 5, "2024-01-02")] * 9 + [("a", 6, "2024-01-02")] + [("b", 5, "2024-01-02")] * 8 + [("b", 900, "2024-01-02")])
    assert rows_of(accounts.unusual_transactions(df)) == [(0, 9, "a", 6, 5, 0)]


def test_overdrafts_are_refused(spark):
    df = transactions(spark, [("a", 5, "2024-01-02"), ("a", -9, "2024-01-02"), ("b", -1, "2024-01-02"), ("a", 6, "2024-01-02"), ("a", -11, "2024-01-02")])
    assert rows_of(accounts.replay_without_overdraft(df)) == [("a", 3, 1, 0, -9), ("b", 0, 1, 0, -1)]


@pytest.mark.parametrize("bits", [0, 2, 5, 16])
def test_summed_runs_change_no_replay(spark, bits):
    """Balances close to 0, where most runs are risky, and a rich account, where few are."""
    draw = random.Random(bits)
    rows = [(draw.choice("aabr"), draw.randint(-9, 9), "2024-01-02") for _ in range(600)]
    rows = [(k, a + 5 * (k == "r"), d) for k, a, d in rows]
    expected = {}
    for key, amount, _ in rows:
        state = expected.get(key, {"applied": 0, "refused": 0, "balance": 0, "refused_total": 0})
        expected[key] = accounts.refuse_overdraft(state, {"amount": amount, "count": 1})
    df = transactions(spark, rows)
    assert {r.key: r.asDict() for r in accounts.replay_without_overdraft(df, bits).collect()} == {k: {"key": k, **s} for k, s in expected.items()}
    plain = df.selectExpr("key", "partition", "offset", "cast(get_json_object(value, '$.amount') AS long) AS amount").distinct()
    reduced = accounts._only_risky_rows(plain, bits).where("key = 'r'").count()
    assert bits != 5 or reduced < plain.where("key = 'r'").count() / 2
