"""Shared fixtures: a local Spark session, the test table folders and DuckDB views.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import time
import os
import tempfile

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
from pyspark.sql import SparkSession

TABLES = [
    "bank_transactions",
    "color_votes",
    "text_lines",
    "user_profiles",
    "user_purchases",
    "post_feed",
    "post_index",
    "consumer_commits",
    "feed_filters",
]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="keyloom-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("keyloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(sql: str, root: str):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            p = os.path.join(root, f"{t}.parquet")
            if os.path.exists(p):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()

    return run
