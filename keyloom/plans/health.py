"""Topic health and consumer position reports over landed topics.

All reports read several topic tables as one union of narrow columns (position,
timestamp, null flags).  Per-partition scans (gaps, late records) are chunked by
offset, so a partition holding billions of records is still scanned by many
tasks; per-key rankings keep a top-k per task before their single small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators import scans
from keyloom.operators.joins import small_side_join
from keyloom.sources import landing
from keyloom.sources.topics import POSITION, read_topics

KEYED_TABLES = ["bank_transactions", "user_profiles", "user_purchases"]
COMMITTED_TOPICS = {t: landing.TOPIC_TABLES[t] for t in ("bank-tx", "color-votes", "text-input", "feed-posts")}


def topics_union(spark: SparkSession, root: str, tables: Sequence[str]) -> DataFrame:
    frames = [landing.topic_table(spark, root, t) for t in tables]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _narrow(records: DataFrame) -> DataFrame:
    return records.select(
        *POSITION, "timestamp", "key",
        F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value"),
    )


def topic_partition_stats(records: DataFrame) -> DataFrame:
    per_pos = _narrow(records).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("timestamp").alias("timestamp"),
        F.first("null_key").alias("null_key"),
        F.first("null_value").alias("null_value"),
    )
    stats = per_pos.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_keys"),
        F.count(F.when(F.col("null_value"), 1)).alias("null_values"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return stats.select(
        "topic", "partition", "records", "first_offset", "last_offset", missing.alias("missing"),
        "first_timestamp", "last_timestamp", "null_keys", "null_values", "repeated_rows",
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    rows = scans.previous(
        records.select(*POSITION),
        by=["topic", "partition"],
        order=["offset"],
        chunk=[F.shiftright(F.col("offset"), scans.OFFSET_CHUNK_BITS)],
        values={"prev": F.col("offset")},
        dedupe=POSITION,
    )
    gaps = rows.where(F.col("has_neighbour") & (F.col("offset") - F.col("prev") > 1))
    return gaps.select(
        "topic", "partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def landed_duplicates(records: DataFrame) -> DataFrame:
    """Positions landed more than once; ``consistent`` when all copies agree (nulls equal nulls)."""
    rec = F.struct("key", "value", "timestamp")
    per_pos = records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), F.min(rec).alias("lo"), F.max(rec).alias("hi")
    )
    dup = per_pos.where(F.col("copies") > 1)
    same = (
        F.col("lo.key").eqNullSafe(F.col("hi.key"))
        & F.col("lo.value").eqNullSafe(F.col("hi.value"))
        & F.col("lo.timestamp").eqNullSafe(F.col("hi.timestamp"))
    )
    return dup.select(*POSITION, "copies", same.alias("consistent"))


def late_records(records: DataFrame) -> DataFrame:
    rows = scans.running(
        records.select(*POSITION, "timestamp"),
        by=["topic", "partition"],
        order=["offset"],
        chunk=[F.shiftright(F.col("offset"), scans.OFFSET_CHUNK_BITS)],
        aggs={"prev_max": ("max", F.col("timestamp"))},
        include_current=False,
        dedupe=POSITION,
    )
    late = F.col("timestamp") < F.col("prev_max")
    lateness = F.unix_micros(F.col("prev_max")) - F.unix_micros(F.col("timestamp"))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late"),
        F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).cast("long").alias("max_lateness_us"),
    )


def key_skew_report(records: DataFrame, top: int = 3) -> DataFrame:
    keyed = records.where(F.col("key").isNotNull()).select(*POSITION, "key").distinct()
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc()))
    heavy = per_key.withColumn("rank", rank).where(F.col("rank") <= top)
    # One row per topic: a table bounded by the number of topics read.
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    out = heavy.join(F.broadcast(totals), "topic")
    return out.select(
        "topic", F.col("rank").cast("int"), "key", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the offset of the latest commit by time (largest on a tie)."""
    order = F.struct("commit_time", "committed_offset")
    return commits.groupBy("group_id", "topic", "partition").agg(F.max_by("committed_offset", order).alias("committed_offset"))


def _partition_ranges(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    latest = latest_commits(commits)
    ranges = _partition_ranges(records)
    positions = records.select(*POSITION).distinct()
    ahead = small_side_join(positions, latest, ["topic", "partition"], "inner")
    lag = ahead.where(F.col("offset") >= F.col("committed_offset")).groupBy("group_id", "topic", "partition").agg(
        F.count(F.lit(1)).alias("lag")
    )
    out = latest.join(ranges, ["topic", "partition"], "left").join(lag, ["group_id", "topic", "partition"], "left")
    return out.select(
        "group_id", "topic", "partition", "committed_offset",
        (F.col("last_offset") + 1).alias("end_offset"), F.coalesce(F.col("lag"), F.lit(0)).alias("lag"),
    )


def resume_positions(commits: DataFrame, records: DataFrame, latest_groups: Sequence[str] = ("post-indexer",)) -> DataFrame:
    """Start offset per group and partition of its topic: commit, else latest or earliest."""
    groups = commits.select("group_id", "topic").distinct()
    ranges = _partition_ranges(records)
    pairs = groups.join(ranges, "topic")
    out = pairs.join(latest_commits(commits), ["group_id", "topic", "partition"], "left")
    to_latest = F.col("group_id").isin(*latest_groups)
    start = (
        F.when(F.col("committed_offset").isNotNull(), F.col("committed_offset"))
        .when(to_latest, F.col("last_offset") + 1)
        .otherwise(F.col("first_offset"))
    )
    source = F.when(F.col("committed_offset").isNotNull(), "commit").when(to_latest, "latest").otherwise("earliest")
    return out.select("group_id", "topic", "partition", start.alias("start_offset"), source.alias("source"))


def stream_tap_report(records: DataFrame) -> DataFrame:
    """Per partition: distinct positions, rows, offset range and null values (records unchanged)."""
    per_pos = records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("value").isNull().cast("int")).alias("null_value")
    )
    return per_pos.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("rows").cast("long").alias("rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("null_value").cast("long").alias("null_values"),
    )


def topic_read(spark: SparkSession, paths: Sequence[str], starting: str = "earliest") -> DataFrame:
    """Read several topics from the earliest (or latest) offsets, one row per position."""
    return read_topics(spark, paths, starting).distinct()


# Queries over a landing folder ----------------------------------------------------------


def query_topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    return topic_partition_stats(topics_union(spark, root, landing.TOPIC_TABLE_NAMES))


def query_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return offset_gaps(topics_union(spark, root, landing.TOPIC_TABLE_NAMES))


def query_landed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return landed_duplicates(topics_union(spark, root, landing.TOPIC_TABLE_NAMES))


def query_late_records(spark: SparkSession, root: str) -> DataFrame:
    return late_records(topics_union(spark, root, landing.TOPIC_TABLE_NAMES))


def query_key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    return key_skew_report(topics_union(spark, root, KEYED_TABLES))


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return landing.table(spark, root, "consumer_commits").distinct()


def query_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return consumer_lag(_commits(spark, root), topics_union(spark, root, list(COMMITTED_TOPICS.values())))


def query_resume_positions(spark: SparkSession, root: str) -> DataFrame:
    return resume_positions(_commits(spark, root), topics_union(spark, root, list(COMMITTED_TOPICS.values())))


def query_stream_tap(spark: SparkSession, root: str) -> DataFrame:
    return stream_tap_report(landing.topic_table(spark, root, "post_feed"))


def query_topic_read(spark: SparkSession, root: str) -> DataFrame:
    paths = [landing.table_path(root, "text_lines"), landing.table_path(root, "color_votes")]
    return topic_read(spark, paths)
