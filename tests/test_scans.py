"""Chunked ordered scans against a plain-Python scan, with tiny chunks and one hot key."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from keyloom.operators import scans
from keyloom.plans import health


def _records(spark):
    rng = random.Random(17)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}"
        mark = None if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((key, rng.randint(0, 2), i * 3 + rng.randint(0, 2), rng.randint(-50, 50), rng.random() < 0.4, mark))
    # A repeated row of one position (landing is at least once).
    rows.append(rows[5])
    df = spark.createDataFrame(rows, "key string, partition int, offset long, amount int, is_mark boolean, mark string")
    return rows, df


def _by_key(rows):
    out = {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out


def chunk():
    """Two-offset chunks, so every key's scan crosses many chunk boundaries."""
    return [F.col("partition"), F.shiftright(F.col("offset"), 1)]


def test_running_sum_and_max(spark):
    rows, df = _records(spark)
    got = scans.running(
        df, ["key"], ["partition", "offset"], chunk(),
        {"total": ("sum", F.col("amount")), "top": ("max", F.col("amount")), "n": ("count", F.lit(1))},
        dedupe=["partition", "offset"],
    )
    got = {(r["partition"], r["offset"]): (r["total"], r["top"], r["n"]) for r in got.collect()}
    want = {}
    for recs in _by_key(rows).values():
        total, top = 0, None
        for n, r in enumerate(recs, 1):
            total += r[3]
            top = r[3] if top is None else max(top, r[3])
            want[(r[1], r[2])] = (total, top, n)
    assert got == want


def test_previous_and_next(spark):
    rows, df = _records(spark)
    prev = scans.previous(df, ["key"], ["partition", "offset"], chunk(), {"p": F.col("offset")}, dedupe=["partition", "offset"])
    nxt = scans.previous(df, ["key"], ["partition", "offset"], chunk(), {"p": F.col("offset")}, dedupe=["partition", "offset"], following=True)
    got_prev = {(r["partition"], r["offset"]): r["p"] for r in prev.collect()}
    got_next = {(r["partition"], r["offset"]): r["p"] for r in nxt.collect()}
    for recs in _by_key(rows).values():
        for i, r in enumerate(recs):
            assert got_prev[(r[1], r[2])] == (recs[i - 1][2] if i > 0 else None)
            assert got_next[(r[1], r[2])] == (recs[i + 1][2] if i + 1 < len(recs) else None)


def test_last_marked(spark):
    rows, df = _records(spark)
    marker = F.when(F.col("is_mark"), F.struct(F.col("mark").alias("v")))
    got = scans.last_marked(df, ["key"], ["partition", "offset"], chunk(), marker, "seen", dedupe=["partition", "offset"])
    got = {(r["partition"], r["offset"]): (r["seen"]["v"] if r["seen"] else "none") for r in got.collect()}
    for recs in _by_key(rows).values():
        seen = "none"
        for r in recs:
            if r[4]:
                seen = r[5]
            assert got[(r[1], r[2])] == seen


def test_repeats_are_dropped_by_the_sort(spark, capsys):
    """Copies of a position count once, and no task keeps a table of all positions to find them."""
    rows = [("a", 0, 1, 50), ("a", 0, 2, 40), ("a", 0, 2, 40), ("a", 0, 70_000, 45), ("a", 0, 70_000, 45), ("b", 1, 2, 10), ("b", 1, 2, 10)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, t long").withColumn("timestamp", F.timestamp_seconds("t"))
    late = health.late_records(df)
    assert sorted(map(tuple, late.collect())) == [("a", 0, 3, 2, 10_000_000), ("b", 1, 1, 0, 0)]
    late.explain()
    assert not re.search(r"Aggregate\(keys=\[[^\]]*offset", capsys.readouterr().out)
