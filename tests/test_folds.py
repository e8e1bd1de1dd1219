"""A user fold (the balance fold) equals the built-in running and final balances, across chunks."""

from __future__ import annotations

import json

from row_checks import rows_of
from pyspark.sql import functions as F

from keyloom import session
from keyloom.operators import scans
from keyloom.operators.folds import Fold, keyed_fold
from keyloom.plans import transactions as tx
from keyloom.sources import landing


def _balance_fold() -> Fold:
    def step(s, r):
        t = int(r["time"].timestamp() * 1000)
        return {"count": s["count"] + 1, "balance": s["balance"] + int(r["amount"]), "time": max(s["time"], t)}

    def combine(a, b):
        return {"count": a["count"] + b["count"], "balance": a["balance"] + b["balance"], "time": max(a["time"], b["time"])}

    return Fold(init={"count": 0, "balance": 0, "time": 0}, step=step, combine=combine)


def test_fold_matches_running_balances(spark, sf001):
    session.ensure_conf(spark)
    src = landing.topic_table(spark, sf001, "bank_transactions")
    accepted = tx.decoded_accepted(src, skip_null_keys=True).select("key", "partition", "offset", "amount", "time")
    # Small chunks, so the busiest accounts span many of them.
    chunk = scans.offset_chunks(bits=9)
    running = keyed_fold(accepted, ["key"], ["partition", "offset"], chunk, _balance_fold(), running=True)
    got = [(k, p, o, json.loads(s)["count"], json.loads(s)["balance"]) for k, p, o, s in rows_of(running, ["key", "partition", "offset", "state"])]
    want = rows_of(tx.running_aggregate(src), ["key", "partition", "offset", "count", "balance"])
    assert sorted(got) == sorted(want)
    final = keyed_fold(accepted, ["key"], ["partition", "offset"], chunk, _balance_fold())
    got_final = sorted((k, json.loads(s)["count"], json.loads(s)["balance"]) for k, s in rows_of(final))
    want_final = sorted(rows_of(tx.account_balance(src), ["key", "count", "balance"]))
    assert got_final == want_final
    busiest = accepted.groupBy("key").count().orderBy(F.col("count").desc()).first()["key"]
    spans = accepted.where(F.col("key") == busiest).select(*[c.alias(f"c{i}") for i, c in enumerate(chunk)]).distinct()
    assert spans.count() > 1
