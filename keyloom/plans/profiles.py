"""Profile changelog and purchase enrichment jobs.

``user_profiles`` is a compacted changelog (key = user id, value = profile text,
null value = delete); ``user_purchases`` holds facts keyed by the same user ids.

* Final-table jobs (``changelog_table``, ``lookup_join_*``) take each key's record
  with the greatest (partition, offset): a replay's view.  ``max_by`` over a struct
  reduces map-side, so hot users cost no more than others.
* Arrival-time jobs (``purchase_enrichment_*``) put both topics in one order --
  timestamp, profile records before purchases, partition, offset -- and give each
  purchase the last profile record before it, via the chunked as-of scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import session
from keyloom.operators import scans
from keyloom.operators.joins import asof_lookup, lookup_join
from keyloom.sources import landing
from keyloom.sources.topics import ENVELOPE_COLUMNS, POSITION, compact

PROFILES = "user_profiles"
PURCHASES = "user_purchases"


def _log_order() -> Column:
    return F.struct("partition", "offset")


def changelog_table(profiles: DataFrame) -> DataFrame:
    """Current table: latest record per key by (partition, offset); deleted keys removed."""
    rec = F.struct("value", "partition", "offset", "timestamp")
    latest = profiles.where(F.col("key").isNotNull()).groupBy("key").agg(F.max_by(rec, _log_order()).alias("r"))
    return latest.select("key", "r.*").where(F.col("value").isNotNull())


def lookup_table(profiles: DataFrame, cutoff: Column) -> DataFrame:
    """The table as it stood at ``cutoff``: latest by (timestamp, partition, offset) among earlier records."""
    rec = F.struct("value", "timestamp")
    order = F.struct("timestamp", "partition", "offset")
    rows = profiles.where(F.col("key").isNotNull() & (F.col("timestamp") <= cutoff))
    latest = rows.groupBy("key").agg(F.max_by(rec, order).alias("r"))
    return latest.select("key", "r.*").where(F.col("value").isNotNull())


def compact_topic(profiles: DataFrame) -> DataFrame:
    """Last record of every non-null key, delete markers kept, at their positions."""
    return compact(profiles)


def profile_validity(profiles: DataFrame) -> DataFrame:
    """Each profile version with [valid_from, valid_to): the next record of the key ends it."""
    rows = scans.previous(
        profiles.where(F.col("key").isNotNull()).select(*POSITION, "key", "value", "timestamp"),
        by=["key"],
        order=["timestamp", "partition", "offset"],
        chunk=scans.time_chunks(),
        values={"valid_to": F.col("timestamp")},
        dedupe=POSITION,
        following=True,
    )
    return rows.where(F.col("value").isNotNull()).select(
        F.col("key").alias("user"), "partition", "offset", "value",
        F.col("timestamp").alias("valid_from"), "valid_to",
    )


def deleted_users(profiles: DataFrame) -> DataFrame:
    """Users whose latest record is a delete, with how many versions they had before."""
    keyed = profiles.where(F.col("key").isNotNull()).select(*POSITION, "key", "value", "timestamp").distinct()
    rec = F.struct("value", "timestamp", "partition", "offset")
    per_key = keyed.groupBy("key").agg(
        F.max_by(rec, _log_order()).alias("r"),
        F.count(F.col("value")).alias("versions"),
    )
    return per_key.where(F.col("r.value").isNull()).select(
        F.col("key").alias("user"),
        F.col("r.timestamp").alias("deleted_at"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        "versions",
    )


def pair_value(text: Column, name: str) -> Column:
    """Value of the first ``name=value`` pair of a comma-separated text, untrimmed; null if none."""
    pairs = F.split(text, ",", -1)
    hits = F.filter(pairs, lambda p: (F.instr(p, "=") > 0) & (F.substring_index(p, "=", 1) == F.lit(name)))
    return F.substring(F.get(hits, 0), len(name) + 2, 1 << 30)


def tier_of(profile: Column) -> Column:
    """Lower-cased value of the first ``tier=`` pair of a profile, untrimmed; null if none."""
    return F.lower(pair_value(profile, "tier"))


def table_count(profiles: DataFrame) -> DataFrame:
    """Current users per tier; tiers that lost every user show 0.

    The tiers are those of every non-null profile record (a distinct over a
    handful of values, reduced map-side); the counts come from the current table.
    """
    keyed = profiles.where(F.col("key").isNotNull())
    seen = keyed.where(F.col("value").isNotNull()).select(tier_of(F.col("value")).alias("tier")).distinct()
    current = changelog_table(keyed).select(tier_of(F.col("value")).alias("tier"))
    counts = current.groupBy("tier").agg(F.count(F.lit(1)).alias("users"))
    joined = seen.join(counts, seen["tier"].eqNullSafe(counts["tier"]), "left")
    return joined.select(seen["tier"], F.coalesce(counts["users"], F.lit(0)).alias("users"))


def _purchases(purchases: DataFrame) -> DataFrame:
    rows = purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return rows.select(*POSITION, "key", "value", "timestamp").distinct()


def _render(purchase: Column, profile: Column) -> Column:
    return F.when(
        profile.isNull(), F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]")))


def _enriched(rows: DataFrame) -> DataFrame:
    return rows.select(
        "partition", "offset", F.col("key").alias("user"), F.col("value").alias("purchase"), "profile",
        _render(F.col("value"), F.col("profile")).alias("value"),
    )


def lookup_join_final(purchases: DataFrame, profiles: DataFrame, how: str) -> DataFrame:
    """Purchases joined to the final profile table (inner drops, left keeps, misses)."""
    table = changelog_table(profiles).select("key", F.col("value").alias("profile"))
    joined = lookup_join(_purchases(purchases), table, F.col("key"), how)
    return _enriched(joined)


def enrichment_on_arrival(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every purchase with the buyer's profile as it stood on arrival (null if none)."""
    facts = purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    facts = facts.select(*POSITION, "key", "value", "timestamp")
    log = profiles.where(F.col("key").isNotNull()).select(*POSITION, "key", "value", "timestamp")
    seen = asof_lookup(
        facts,
        log,
        key="key",
        order=["timestamp", "partition", "offset"],
        value="value",
        out="profile",
        dedupe=POSITION,
    )
    return _enriched(seen)


def purchase_enrichment_left(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    return enrichment_on_arrival(purchases, profiles)


def purchase_enrichment_inner(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    return enrichment_on_arrival(purchases, profiles).where(F.col("profile").isNotNull())


def purchases_per_user(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    rows = enrichment_on_arrival(purchases, profiles)
    return rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(F.col("profile")).alias("with_profile"),
        F.count(F.when(F.col("profile").isNull(), 1)).alias("without_profile"),
    )


def orphan_purchases(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases by users who never had any profile record (a left anti join)."""
    known = profiles.where(F.col("key").isNotNull()).select(F.col("key").alias("user")).distinct()
    rows = purchases.where(F.col("key").isNotNull()).select(*POSITION, "key", "value", "timestamp")
    rows = rows.distinct()
    orphans = rows.join(known, rows["key"] == known["user"], "left_anti")
    return orphans.select(
        "partition", "offset", F.col("key").alias("user"), F.col("value").alias("purchase"), "timestamp"
    )


def customer_summary(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per current user: name, tier and city, number of purchases, total spent and time of the latest purchase.

    Only a purchase with a whole ``qty`` and a ``price`` of at most two decimals adds to the total.
    """
    field = lambda name: pair_value(F.trim("value"), name)
    rows = _purchases(purchases).select("key", "timestamp", field("qty").alias("qty"), field("price").alias("price"))
    priced = F.col("qty").rlike(r"\A[0-9]{1,9}\z") & F.col("price").rlike(r"\A[0-9]{1,9}(\.[0-9]{1,2})?\z")
    cost = F.when(priced, F.col("qty").try_cast("decimal(9,0)") * F.col("price").try_cast("decimal(11,2)"))
    bought = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(cost).cast("decimal(38,2)").alias("spent"), F.max("timestamp").alias("last_purchase")
    )
    users = changelog_table(profiles).select("key", field("name").alias("name"), F.lower(field("tier")).alias("tier"), field("city").alias("city"))
    return users.join(bought, "key", "left").select(
        F.col("key").alias("user"), "name", "tier", "city", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("spent", F.lit(0).cast("decimal(38,2)")).alias("spent"), "last_purchase",
    )


def without_deleted_users(purchases: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both topics without the records of deleted users; of their profiles only the delete marker stays."""
    deleted = deleted_users(profiles).select(F.col("user").alias("key"), F.struct("partition", "offset").alias("marker"))
    kept = profiles.select(*ENVELOPE_COLUMNS).distinct().join(deleted, "key", "left")
    kept = kept.where(F.col("marker").isNull() | (F.col("marker") == _log_order()))
    others = purchases.select(*ENVELOPE_COLUMNS).distinct().join(deleted, "key", "left_anti")
    return others.select(*ENVELOPE_COLUMNS), kept.select(*ENVELOPE_COLUMNS)


def run_erase_deleted_users(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write both topics without deleted users to new topic folders."""
    session.ensure_conf(spark)
    out = {name: os.path.join(output_dir, name) for name in (PURCHASES, PROFILES)}
    for rows, path in zip(without_deleted_users(*_tables(spark, input_dir)), out.values()):
        rows.write.parquet(path)
    return out


def query_erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    out = run_erase_deleted_users(spark, root, session.run_dir(spark, "erase_deleted_users"))
    return spark.read.parquet(*out.values()).select(*POSITION, "key", "value", "timestamp")


def run_customer_summary(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write one row per current user."""
    session.ensure_conf(spark)
    path = os.path.join(output_dir, "customers")
    customer_summary(*_tables(spark, input_dir)).write.parquet(path)
    return {"customers": path}


def query_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(run_customer_summary(spark, root, session.run_dir(spark, "customer_summary"))["customers"])


def run_changelog_table(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the current profile table keyed by user."""
    src = landing.topic_table(spark, input_dir, PROFILES)
    path = os.path.join(output_dir, "profiles_current")
    changelog_table(src).repartition("key").write.mode("overwrite").parquet(path)
    return {"profiles_current": path}


def run_compact_topic(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the compacted profile topic to a new topic folder."""
    src = landing.topic_table(spark, input_dir, PROFILES)
    path = os.path.join(output_dir, "user-profiles-compacted")
    compact_topic(src).select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(path)
    return {"topic": path}


def run_purchase_enrichment(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the left and inner enrichment outputs, keyed by user, from one computation."""
    purchases = landing.topic_table(spark, input_dir, PURCHASES)
    profiles = landing.topic_table(spark, input_dir, PROFILES)
    out = {n: os.path.join(output_dir, n) for n in ("enriched_left", "enriched_inner")}
    enrichment_on_arrival(purchases, profiles).write.mode("overwrite").parquet(out["enriched_left"])
    left = spark.read.parquet(out["enriched_left"])
    left.where(F.col("profile").isNotNull()).write.mode("overwrite").parquet(out["enriched_inner"])
    return out


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return landing.topic_table(spark, root, PURCHASES), landing.topic_table(spark, root, PROFILES)


def query_changelog_table(spark: SparkSession, root: str) -> DataFrame:
    out = run_changelog_table(spark, root, session.run_dir(spark, "changelog_table"))
    return spark.read.parquet(out["profiles_current"])


def query_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    return lookup_table(landing.topic_table(spark, root, PROFILES), F.lit("2026-03-05T12:00:00Z").cast("timestamp"))


def query_compact_topic(spark: SparkSession, root: str) -> DataFrame:
    out = run_compact_topic(spark, root, session.run_dir(spark, "compact_topic"))
    return spark.read.schema(landing.topic_table(spark, root, PROFILES).schema).parquet(out["topic"])


def query_profile_validity(spark: SparkSession, root: str) -> DataFrame:
    return profile_validity(landing.topic_table(spark, root, PROFILES))


def query_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    return deleted_users(landing.topic_table(spark, root, PROFILES))


def query_table_count(spark: SparkSession, root: str) -> DataFrame:
    return table_count(landing.topic_table(spark, root, PROFILES))


def query_lookup_join_inner(spark: SparkSession, root: str) -> DataFrame:
    return lookup_join_final(*_tables(spark, root), "inner")


def query_lookup_join_left(spark: SparkSession, root: str) -> DataFrame:
    return lookup_join_final(*_tables(spark, root), "left")


def query_purchase_enrichment_left(spark: SparkSession, root: str) -> DataFrame:
    out = run_purchase_enrichment(spark, root, session.run_dir(spark, "purchase_enrichment"))
    return spark.read.parquet(out["enriched_left"])


def query_purchase_enrichment_inner(spark: SparkSession, root: str) -> DataFrame:
    out = run_purchase_enrichment(spark, root, session.run_dir(spark, "purchase_enrichment"))
    return spark.read.parquet(out["enriched_inner"])


def query_purchases_per_user(spark: SparkSession, root: str) -> DataFrame:
    return purchases_per_user(*_tables(spark, root))


def query_orphan_purchases(spark: SparkSession, root: str) -> DataFrame:
    return orphan_purchases(*_tables(spark, root))


def enrichment_drift(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases whose profile on arrival differs from the buyer's final profile.

    These are the rows where a replay against the final table (``lookup_join_left``)
    tells a different story from the live enrichment (``purchase_enrichment_left``):
    the buyer changed or deleted their profile after the purchase, or created it
    later.  Columns: partition, offset, user, arrival_profile, final_profile.
    """
    arrival = enrichment_on_arrival(purchases, profiles).select(
        "partition", "offset", "user", F.col("profile").alias("arrival_profile")
    )
    final = lookup_join_final(purchases, profiles, "left").select(
        "partition", "offset", F.col("profile").alias("final_profile")
    )
    both = arrival.join(final, ["partition", "offset"])
    return both.where(~F.col("arrival_profile").eqNullSafe(F.col("final_profile")))


def query_enrichment_drift(spark: SparkSession, root: str) -> DataFrame:
    return enrichment_drift(*_tables(spark, root))


def tier_revenue(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases, units and revenue per buyer tier at the time of purchase.

    The tier is that of the profile each purchase saw on arrival (null when none).
    ``qty`` (integer) and ``price`` (decimal) come from the purchase's first pairs of
    those names; a purchase without a readable quantity or price still counts as a
    purchase but adds no units or revenue.  Revenue is the exact decimal sum of
    ``qty * price``.
    """
    rows = enrichment_on_arrival(purchases, profiles)
    qty = pair_value(F.col("purchase"), "qty").try_cast("int")
    price = pair_value(F.col("purchase"), "price").try_cast("decimal(18,2)")
    priced = rows.select(tier_of(F.col("profile")).alias("tier"), qty.alias("qty"), price.alias("price"))
    line = F.when(F.col("qty").isNotNull() & F.col("price").isNotNull(), F.col("qty") * F.col("price"))
    return priced.groupBy("tier").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.when(line.isNotNull(), F.col("qty"))).cast("long").alias("units"),
        F.sum(line).cast("decimal(38,2)").alias("revenue"),
    )


def query_tier_revenue(spark: SparkSession, root: str) -> DataFrame:
    return tier_revenue(*_tables(spark, root))
