"""Word and colour jobs against the DuckDB reference SQL and hand-made records."""

from __future__ import annotations

import pytest
from row_checks import assert_same_rows, rows_of
from pyspark.sql import functions as F

from keyloom.plans import colors, colors_sql, words, words_sql
from keyloom.sources import landing
from keyloom.sources.topics import ENVELOPE_SCHEMA

WORD_CASES = [
    ("word_count", words.word_count, words_sql.WORD_COUNT),
    ("line_tokens", words.line_tokens, words_sql.LINE_TOKENS),
    ("top_words", words.top_words, words_sql.TOP_WORDS),
]
COLOR_CASES = [
    ("color_vote_parse", lambda df: colors.vote_parse(df).drop("topic"), colors_sql.COLOR_VOTE_PARSE),
    ("favourite_color_count", colors.favourite_color_count, colors_sql.FAVOURITE_COLOR_COUNT),
    ("stream_count", colors.stream_count, colors_sql.STREAM_COUNT),
    ("changelog_deltas", colors.changelog_deltas, colors_sql.CHANGELOG_DELTAS),
    ("user_color_history", colors.user_color_history, colors_sql.USER_COLOR_HISTORY),
    ("color_count_history", colors.color_count_history, colors_sql.COLOR_COUNT_HISTORY),
    ("color_vote_rejects", lambda df: colors.vote_rejects(df).drop("topic"), colors_sql.COLOR_VOTE_REJECTS),
]


@pytest.mark.parametrize("name,job,reference", WORD_CASES, ids=[c[0] for c in WORD_CASES])
def test_words_match_reference_sql(spark, sf001, duck, name, job, reference):
    src = landing.topic_table(spark, sf001, "text_lines")
    assert_same_rows(job(src), duck(reference, sf001))


@pytest.mark.parametrize("name,job,reference", COLOR_CASES, ids=[c[0] for c in COLOR_CASES])
def test_colors_match_reference_sql(spark, sf001, duck, name, job, reference):
    src = landing.topic_table(spark, sf001, "color_votes")
    assert_same_rows(job(src), duck(reference, sf001))


def _topic(spark, values, topic="t"):
    data = [(None, v, topic, 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, ENVELOPE_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_micros(F.col("offset") * 1_000_000 + 1_700_000_000_000_000))


def test_word_tokens_follow_java_split(spark):
    df = _topic(spark, ["Hi, there.", " hi", "", "!!!", "café_1 naïve", None, "Hi, there."])
    got = dict(rows_of(words.word_count(df)))
    assert got == {"hi": 3, "": 2, "there": 2, "caf": 1, "_1": 1, "na": 1, "ve": 1}
    assert rows_of(words.line_rejects(df), ["offset", "reason"]) == [(5, "null_value")]


def test_favourite_color_rules(spark):
    values = ["u1,blue", "u2,green", "U1,RED", "u3,red,extra", "u2,yellow", "u4, red", "nocomma", ",red",
              "u3,red", "u5,,red", "u5,", ",", None]
    df = _topic(spark, values)
    assert dict(rows_of(colors.favourite_color_count(df))) == {"red": 3, "green": 1, "blue": 0}
    assert rows_of(colors.vote_rejects(df), ["offset", "reason"]) == [
        (10, "no_color_field"), (11, "no_color_field"), (12, "null_value")]
    hist = rows_of(colors.user_color_history(df), ["user", "votes", "changes", "first_color", "current_color"])
    assert ("u1", 2, 1, "blue", "red") in hist and ("", 1, 0, "red", "red") in hist


def test_estimates_are_close(spark, sf001):
    src = landing.topic_table(spark, sf001, "text_lines")
    exact = words.word_count(src).count()
    est = words.distinct_word_estimate(src).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    counts = dict(rows_of(words.word_count(src)))
    n = sum(counts.values())
    freq = dict(rows_of(words.frequent_words_estimate(src)))
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(freq)
    assert all(counts[w] >= 0.0009 * n and counts[w] <= c <= counts[w] + 0.0001 * n for w, c in freq.items())
    votes = landing.topic_table(spark, sf001, "color_votes")
    exact_voters = dict(rows_of(colors.vote_parse(votes).groupBy("color").agg(F.countDistinct("user"))))
    for color, voters in rows_of(colors.approx_voters_per_color(votes)):
        assert abs(voters - exact_voters[color]) <= 0.02 * exact_voters[color]


def test_topic_write_keeps_key_order(spark, sf001, tmp_path):
    src = landing.topic_table(spark, sf001, "color_votes")
    back = colors.vote_topic_write(src, str(tmp_path / "votes"))
    assert back.count() == colors.vote_parse(src).count()
    per_key = back.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    ordered = [r for r in back.orderBy("partition", "offset").collect()]
    last = {}
    for r in ordered:
        assert last.get(r["key"], r["timestamp"]) <= r["timestamp"]
        last[r["key"]] = r["timestamp"]


def test_topic_write_appends_after_existing_offsets(spark, tmp_path):
    path = str(tmp_path / "topic")
    df = _topic(spark, ["u1,red", "u2,blue", "u1,green"])
    first = colors.vote_topic_write(df, path)
    second = colors.vote_topic_write(df, path)
    assert second.count() == 2 * first.count()
    assert second.select("partition", "offset").distinct().count() == second.count()
