"""User folds over a stream equal the same fold over all records at once; the transactions are made up for the test."""

from __future__ import annotations

import json
import random

import pytest
from keyloom.streaming import jobs

START = {"best": -1, "streak": 0, "word": ""}
STATE = "best long, streak int, word string"


def rising(state: dict, record: dict) -> dict:
    """The largest amount so far, and how many transactions in a row have raised it."""
    if record["amount"] > state["best"]:
        return {"best": record["amount"], "streak": state["streak"] + 1, "word": state["word"][-3:] + str(record["amount"] % 10)}
    return {**state, "streak": 0}


def test_records_are_decoded_once(spark, tmp_path, capsys):
    """Dropping rejected records must not repeat the decoding, and the progress tells how many there were."""
    source = str(tmp_path / "topic")
    values = ['{"name": "x", "amount": 5, "time": "2026-03-04T10:11:12Z"}', "{ not an object", '{"amount": 5}']
    df = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "value string, offset long").selectExpr(
        "'a' AS key", "value", "'bank-tx' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp"
    )
    df.coalesce(1).write.parquet(source)
    query = jobs.start_transaction_fold(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"), START, rising, STATE, state_partitions=2)
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("parseJson") == 1
    seen = [p.observedMetrics["transactions"] for p in query.recentProgress if p.numInputRows]
    assert [(m.records, m.rejected) for m in seen] == [(3, 2)]
