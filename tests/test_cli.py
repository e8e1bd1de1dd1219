"""The command-line entry point runs a batch job over a landing folder."""

from __future__ import annotations

import json

from row_checks import rows_of

from keyloom import __main__ as cli
from keyloom.plans import colors
from keyloom.sources import landing


def test_colour_job_from_the_command_line(spark, sf001, tmp_path, capsys):
    cli.main(["favourite_color_count", "--input", sf001, "--output", str(tmp_path / "out")])
    paths = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    got = spark.read.parquet(paths["color_counts"])
    want = colors.favourite_color_count(landing.topic_table(spark, sf001, "color_votes"))
    assert rows_of(got) == rows_of(want)
    assert spark.read.parquet(paths["rejects"]).count() > 0


def test_any_batch_query_from_the_command_line(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "skew")
    cli.main(["query", "--name", "key_skew_report", "--input", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 9
    assert "account_balance" in cli.batch_queries() and "tier_revenue" in cli.batch_queries()
