"""Favourite-colour jobs over the ``color_votes`` topic.

A raw vote is ``user,colour`` text.  ``vote_parse`` applies the colour job's
stages in order -- comma filter, re-key by the lower-cased first field, value the
lower-cased second field, allow-list -- and sets aside records that have no
colour field.  A user's current colour is their last counted vote in
(timestamp, partition, offset) order; an invalid colour leaves the earlier vote
standing.

Per-user work uses ``max_by``/``min_by`` aggregates, which reduce map-side, and the
ordered scans of ``operators.scans`` chunked by time, so the very active voters
are spread over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import session
from keyloom.operators import scans
from keyloom.sources import landing
from keyloom.sources.topics import POSITION, read_topic, write_topic

TOPIC_TABLE = "color_votes"
# Colours a vote may name, exactly, after lower-casing.
ALLOWED_COLORS = ["red", "green", "blue"]
ORDER = ["timestamp", "partition", "offset"]


def _classified(df: DataFrame, allowed: list[str]) -> DataFrame:
    value = F.col("value")
    fields = F.split(value, ",", -1)
    has_comma = F.instr(value, ",") > 0
    # Nothing but commas after the first comma: there is no colour field.
    no_color_field = value.rlike("^[^,]*,+$")
    user = F.lower(F.get(fields, 0))
    color = F.lower(F.get(fields, 1))
    status = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~has_comma, F.lit("dropped"))
        .when(no_color_field, F.lit("no_color_field"))
        .when(~color.isin(*allowed), F.lit("dropped"))
        .otherwise(F.lit("counted"))
    )
    return df.select(*POSITION, "timestamp", "key", "value", user.alias("user"), color.alias("color"), status.alias("status"))


def vote_parse(df: DataFrame, allowed: list[str] = ALLOWED_COLORS) -> DataFrame:
    """Counted votes, one row per position: topic, partition, offset, timestamp, user, color."""
    rows = _classified(df, allowed).where(F.col("status") == "counted")
    return rows.select(*POSITION, "timestamp", "user", "color").distinct()


def counted_votes(df: DataFrame, allowed: list[str] = ALLOWED_COLORS) -> DataFrame:
    """Counted votes with copies of a position kept (for idempotent aggregates)."""
    rows = _classified(df, allowed).where(F.col("status") == "counted")
    return rows.select(*POSITION, "timestamp", "user", "color")


def vote_rejects(df: DataFrame) -> DataFrame:
    """Votes the colour job cannot read: null values and values without a colour field."""
    rows = _classified(df, ALLOWED_COLORS).where(F.col("status").isin("null_value", "no_color_field"))
    return rows.select(*POSITION, "key", "value", F.col("status").alias("reason")).dropDuplicates(POSITION)


def current_votes(votes: DataFrame) -> DataFrame:
    """The latest counted vote per user, plus every colour the user ever voted for.

    Columns: user, color, timestamp, partition, offset, colors.  Aggregates are
    idempotent, so repeated rows need no deduplication here.
    """
    order = F.struct(*[F.col(c) for c in ORDER])
    last = F.max_by(F.struct("color", *ORDER), order)
    return votes.groupBy("user").agg(last.alias("_last"), F.collect_set("color").alias("colors")).select(
        "user", "_last.*", "colors"
    )


def color_counts(current: DataFrame) -> DataFrame:
    """(color, count) of current users per colour, zero for colours users left."""
    per_color = current.select(F.explode("colors").alias("c"), F.col("color").alias("current"))
    return per_color.groupBy(F.col("c").alias("color")).agg(
        F.sum(F.when(F.col("c") == F.col("current"), 1).otherwise(0)).cast("long").alias("count")
    )


def favourite_color_count(df: DataFrame) -> DataFrame:
    return color_counts(current_votes(counted_votes(df)))


def stream_count(df: DataFrame) -> DataFrame:
    """Every counted vote per colour, superseded votes included (counts only rise)."""
    return vote_parse(df).groupBy("color").agg(F.count(F.lit(1)).alias("votes"))


def approx_voters_per_color(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct voters per colour (repeats do not matter)."""
    return counted_votes(df).groupBy("color").agg(F.approx_count_distinct("user", rsd).cast("double").alias("voters"))


def _with_previous(df: DataFrame) -> DataFrame:
    return scans.previous(
        counted_votes(df),
        by=["user"],
        order=ORDER,
        chunk=scans.time_chunks(),
        values={"prev_color": F.col("color")},
        dedupe=POSITION,
    )


def changelog_deltas(df: DataFrame) -> DataFrame:
    """Colour count changes per vote: +1 for the colour chosen, -1 for the colour left."""
    rows = _with_previous(df)
    plus = F.struct(F.lit(1).alias("delta"), F.col("color").alias("color"))
    minus = F.when(F.col("has_neighbour"), F.struct(F.lit(-1).alias("delta"), F.col("prev_color").alias("color")))
    both = rows.select("partition", "offset", F.explode(F.array_compact(F.array(plus, minus))).alias("d"))
    return both.select("partition", "offset", F.col("d.delta").cast("int").alias("delta"), F.col("d.color"))


def color_count_history(df: DataFrame) -> DataFrame:
    """Colour counts right after each counted vote, for the colours that vote touched.

    Deltas are taken per user, then summed per colour in one order over all users.
    Both scans are chunked by time, so neither a busy voter nor a popular colour
    lands in one task.
    """
    rows = _with_previous(df)
    same = F.col("has_neighbour") & (F.col("prev_color") == F.col("color"))
    plus = F.struct(F.col("color").alias("color"), F.when(same, 0).otherwise(1).alias("delta"))
    minus = F.when(F.col("has_neighbour") & ~same, F.struct(F.col("prev_color").alias("color"), F.lit(-1).alias("delta")))
    deltas = rows.select(*ORDER, F.explode(F.array_compact(F.array(plus, minus))).alias("d")).select(
        *ORDER, "d.color", "d.delta"
    )
    counted = scans.running(
        deltas,
        by=["color"],
        order=ORDER,
        chunk=scans.time_chunks(),
        aggs={"count": ("sum", F.col("delta"))},
    )
    return counted.select("partition", "offset", "color", F.col("count").cast("long"))


def user_color_history(df: DataFrame) -> DataFrame:
    """Per voter: counted votes, colour switches, first and current colour."""
    rows = _with_previous(df)
    order = F.struct(*[F.col(c) for c in ORDER])
    switched = F.col("has_neighbour") & (F.col("prev_color") != F.col("color"))
    return rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(switched, 1)).alias("changes"),
        F.min_by("color", order).alias("first_color"),
        F.max_by("color", order).alias("current_color"),
    )


def vote_topic_write(df: DataFrame, path: str, partitions: int = 3) -> DataFrame:
    """Append counted votes to a keyed topic folder (user -> colour) and read it back."""
    votes = vote_parse(df)
    keyed = votes.select(
        F.col("user").alias("key"), F.col("color").alias("value"), "timestamp", "partition", "offset"
    ).withColumnRenamed("partition", "src_partition").withColumnRenamed("offset", "src_offset")
    write_topic(
        keyed,
        path,
        topic="favourite-color-votes",
        partitions=partitions,
        order=[F.col("timestamp"), F.col("src_partition"), F.col("src_offset")],
    )
    return read_topic(df.sparkSession, path).select("key", "value", "timestamp", "partition", "offset")


def run_favourite_color_count(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Colour job: quarantine unreadable votes, keep the latest vote per user, write counts."""
    src = landing.topic_table(spark, input_dir, TOPIC_TABLE)
    out = {n: os.path.join(output_dir, n) for n in ("user_votes", "color_counts", "rejects")}
    vote_rejects(src).write.mode("overwrite").parquet(out["rejects"])
    current_votes(counted_votes(src)).write.mode("overwrite").parquet(out["user_votes"])
    users = spark.read.parquet(out["user_votes"])
    color_counts(users).write.mode("overwrite").parquet(out["color_counts"])
    return out


def _src(spark: SparkSession, root: str) -> DataFrame:
    return landing.topic_table(spark, root, TOPIC_TABLE)


def query_favourite_color_count(spark: SparkSession, root: str) -> DataFrame:
    out = run_favourite_color_count(spark, root, session.run_dir(spark, "favourite_color_count"))
    return spark.read.parquet(out["color_counts"])


def query_color_vote_parse(spark: SparkSession, root: str) -> DataFrame:
    return vote_parse(_src(spark, root)).drop("topic")


def query_stream_count(spark: SparkSession, root: str) -> DataFrame:
    return stream_count(_src(spark, root))


def query_changelog_deltas(spark: SparkSession, root: str) -> DataFrame:
    return changelog_deltas(_src(spark, root))


def query_color_count_history(spark: SparkSession, root: str) -> DataFrame:
    return color_count_history(_src(spark, root))


def query_user_color_history(spark: SparkSession, root: str) -> DataFrame:
    return user_color_history(_src(spark, root))


def query_approx_voters_per_color(spark: SparkSession, root: str) -> DataFrame:
    return approx_voters_per_color(_src(spark, root))


def query_topic_write(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(session.run_dir(spark, "topic_write"), "favourite-color-votes")
    return vote_topic_write(_src(spark, root), path)



def query_color_vote_rejects(spark: SparkSession, root: str) -> DataFrame:
    return vote_rejects(_src(spark, root)).drop("topic")
