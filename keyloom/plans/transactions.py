"""Bank transaction jobs: decoding, balances, balance history and audits.

Input is the ``bank_transactions`` topic table: key = account id, value = JSON
``{"name", "amount", "time"}``.  Every job keeps one row per record position,
skips null keys where it groups by key, and applies the decoding rules of
``operators.decode.classify_transactions``.

The decoded rows are projected to a few narrow columns *before* positions are
deduplicated, so the one full shuffle carries numbers, not JSON text.  Grouping by
account uses partial aggregation, so a hot account is reduced map-side.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import session
from keyloom.functions.instants import epoch, iso_instant_text
from keyloom.operators import decode, scans
from keyloom.sources import landing
from keyloom.sources.topics import POSITION, replay_from_time, replay_partition

TOPIC_TABLE = "bank_transactions"
TOPIC = "bank-tx"


def decoded(df: DataFrame) -> DataFrame:
    """Accepted and rejected transactions, one row per position (``reason`` null if accepted)."""
    classified = decode.classify_transactions(df)
    return classified.dropDuplicates(POSITION)


def decoded_accepted(df: DataFrame, skip_null_keys: bool, *also: str) -> DataFrame:
    """Accepted transactions, narrow columns and those of the record named in ``also``, one row per position.

    The accept filter sits above the deduplication: there the optimizer cannot
    push it into the decoding projections, which would evaluate the decoding twice.
    """
    if skip_null_keys:
        df = df.where(F.col("key").isNotNull())
    rows = decode.classify_transactions(df, [*POSITION, "key", *also]).select(*POSITION, "key", "name", "amount", "time", "reason", *also)
    rows = rows.dropDuplicates(POSITION)
    return rows.where(F.col("reason").isNull()).drop("reason")


def transactions_table(df: DataFrame) -> DataFrame:
    """Typed table of accepted transactions: partition, offset, key, name, amount, time."""
    return decoded_accepted(df, skip_null_keys=False).select("partition", "offset", "key", "name", "amount", "time")


def transaction_rejects(df: DataFrame) -> DataFrame:
    """Quarantine: partition, offset, key, value and the first failed rule."""
    value = F.when(F.col("reason").isNotNull(), F.col("value"))  # accepted records need not be shuffled
    rows = decode.classify_transactions(df).select(*POSITION, "key", value.alias("value"), "reason")
    rows = rows.dropDuplicates(POSITION).where(F.col("reason").isNotNull())
    return rows.select("partition", "offset", "key", "value", "reason")


def balances(accepted: DataFrame) -> DataFrame:
    """Fold accepted transactions per key: count, balance and latest time (floor 1970)."""
    return accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        F.greatest(F.max("time"), epoch()).alias("time"),
    )


def account_balance(df: DataFrame) -> DataFrame:
    """Per account key: count, balance and latest transaction time."""
    return balances(decoded_accepted(df, skip_null_keys=True))


def balance_as_of(df: DataFrame, moment: Column) -> DataFrame:
    """Balances over the records produced (record timestamp) at or before ``moment``.

    The timestamp predicate reaches the Parquet scan before anything is decoded.
    """
    return account_balance(df.where(F.col("timestamp") <= moment))


def sample_keys(key: Column, seed: int, fraction: float) -> Column:
    """True for keys in a seeded sample: decided by the seed and the key text only.

    The first 32 bits of ``md5("<seed>:<key>")`` are a uniform number below
    ``2**32``; a key is in the sample when that number is below ``fraction * 2**32``.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("long")
    return h < F.lit(int(fraction * 2**32))


def balance_sample(df: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Exact balances of a seeded sample of accounts.

    The sample predicate runs before decoding, so only sampled accounts are
    decoded, shuffled and folded.
    """
    return account_balance(df.where(F.col("key").isNotNull() & sample_keys(F.col("key"), seed, fraction)))


def keyed_aggregate(df: DataFrame) -> DataFrame:
    """Per account: count, total, smallest and largest amount, first and last time."""
    acc = decoded_accepted(df, skip_null_keys=True)
    return acc.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _keyed_narrow(df: DataFrame) -> DataFrame:
    """Decoded records with a key (accepted or not); scans keep the accepted ones after deduplication."""
    rows = decode.classify_transactions(df.where(F.col("key").isNotNull()))
    return rows.select(*POSITION, "key", "amount", "time", "reason")


def running_aggregate(df: DataFrame) -> DataFrame:
    """The balance history: count, balance and latest time after every accepted record.

    Per key in log order (partition, offset).  The scan is chunked by offset, so one
    account's history is computed by many tasks; deduplication of positions rides
    on the same shuffle.
    """
    rows = scans.running(
        _keyed_narrow(df),
        by=["key"],
        order=["partition", "offset"],
        chunk=scans.offset_chunks(),
        aggs={
            "count": ("count", F.lit(1)),
            "balance": ("sum", F.col("amount")),
            "time": ("max", F.col("time")),
        },
        dedupe=POSITION,
        keep=F.col("reason").isNull(),
    )
    return rows.select(
        "key",
        "partition",
        "offset",
        F.col("count").cast("long").alias("count"),
        F.col("balance").cast("long").alias("balance"),
        F.greatest(F.col("time"), epoch()).alias("time"),
    )


def lowest_running_balance(df: DataFrame) -> DataFrame:
    """Per account: lowest running balance, the first offset it occurs at, final balance."""
    hist = running_aggregate(df)
    return hist.groupBy("key").agg(
        F.min("balance").alias("lowest_balance"),
        F.min_by("offset", F.struct("balance", "offset")).alias("at_offset"),
        F.max_by("balance", F.struct("partition", "offset")).alias("final_balance"),
    )


def out_of_order_transactions(df: DataFrame) -> DataFrame:
    """Per account: records, those dated before an earlier record's time, and the largest delay."""
    rows = scans.running(
        _keyed_narrow(df),
        by=["key"],
        order=["partition", "offset"],
        chunk=scans.offset_chunks(),
        aggs={"prev_max": ("max", F.col("time"))},
        include_current=False,
        dedupe=POSITION,
        keep=F.col("reason").isNull(),
    )
    late = F.col("time") < F.col("prev_max")
    delay = F.unix_millis(F.col("prev_max")) - F.unix_millis(F.col("time"))
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("long").alias("max_delay_ms"),
    )


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_amount_quantiles(df: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 20_000) -> DataFrame:
    """Approximate quantiles of accepted amounts (rank error at most ``1/accuracy`` of N).

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    memory does not grow with the data.
    """
    amounts = decoded_accepted(df, skip_null_keys=False)
    q = F.percentile_approx("amount", quantiles, accuracy)
    agg = amounts.agg(q.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("_q").alias("amount"))
    return agg.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("amount").cast("long"))


def balance_json(balance_rows: DataFrame) -> DataFrame:
    """Render balances as keyed JSON records: ``{"count":..,"balance":..,"time":".."}``."""
    value = F.to_json(
        F.struct(
            F.col("count").cast("long").alias("count"),
            F.col("balance").cast("long").alias("balance"),
            iso_instant_text(F.col("time")).alias("time"),
        )
    )
    return balance_rows.select("key", value.alias("value"))


def table_to_json(df: DataFrame) -> DataFrame:
    return balance_json(account_balance(df))


GENERATOR_ANCHOR = "2026-03-09T00:00:00Z"


def _hash_slice(seed_text: Column, start: int) -> Column:
    return F.conv(F.substring(F.md5(seed_text), start, 8), 16, 10).cast("long")


def generate_transactions(df: DataFrame, seed: int = 1, per_key: int = 10, anchor: str = GENERATOR_ANCHOR) -> DataFrame:
    """Seeded stand-in transactions: ``per_key`` per distinct non-null key.

    Each field is a slice of ``md5("<seed>:<key>:<seq>")``: amount 0..999, hours
    0..23 and minutes 0..59 back from ``anchor``.  Values depend only on the seed,
    key and sequence number, so any split of the job gives the same rows.
    """
    keys = df.where(F.col("key").isNotNull()).select("key").distinct()
    rows = keys.select("key", F.explode(F.sequence(F.lit(0), F.lit(per_key - 1))).alias("seq"))
    text = F.concat_ws(":", F.lit(str(seed)), F.col("key"), F.col("seq").cast("string"))
    amount = (_hash_slice(text, 1) % 1000).cast("int")
    hours = _hash_slice(text, 9) % 24
    minutes = _hash_slice(text, 17) % 60
    anchor_us = F.unix_micros(F.lit(anchor).cast("timestamp"))
    time = F.timestamp_micros(anchor_us - (hours * 60 + minutes) * F.lit(60_000_000))
    out = rows.select(
        "key", F.col("seq").cast("int").alias("seq"), F.col("key").alias("name"), amount.alias("amount"), time.alias("time")
    )
    value = F.to_json(F.struct("name", "amount", iso_instant_text(F.col("time")).alias("time")))
    value = F.regexp_replace(value, r'(:\d\d)Z"}$', '$1.000Z"}')
    return out.withColumn("value", value)


def topic_replay(df: DataFrame, partition: int = 0, start_offset: int = 15, max_records: int = 500) -> DataFrame:
    """One poll of the transaction topic: partition ``partition`` from ``start_offset``."""
    return replay_partition(df.where(F.col("topic") == TOPIC), partition, start_offset, max_records)


def topic_replay_from_time(df: DataFrame, start: str = "2026-03-05T00:00:00Z") -> DataFrame:
    """Every partition from its first record produced at or after ``start``."""
    return replay_from_time(df.where(F.col("topic") == TOPIC), F.lit(start).cast("timestamp"))


# Jobs with input and output locations -------------------------------------------------


def run_account_balance(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Balance job: decode transactions, quarantine rejects, write one row per account.

    The topic is decoded once into the accepted table and the quarantine (see
    ``run_transactions_decode``); balances fold the accepted table.  Writes
    ``balances`` (key, count, balance, time) and ``balance_json`` (key, value) as
    well; returns all paths.
    """
    out = run_transactions_decode(spark, input_dir, output_dir)
    out.update({n: os.path.join(output_dir, n) for n in ("balances", "balance_json")})
    accepted = spark.read.parquet(out["transactions"]).where(F.col("key").isNotNull())
    balances(accepted).write.mode("overwrite").parquet(out["balances"])
    written = spark.read.parquet(out["balances"])
    balance_json(written).write.mode("overwrite").parquet(out["balance_json"])
    return out


def run_transactions_decode(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write accepted transactions and rejects to separate tables in one pass.

    One write splits the decoded records by status into ``decoded/status=accepted``
    (the typed table) and ``decoded/status=rejected`` (the quarantine, with the raw
    value and the reason), so the topic is read and decoded once.
    """
    session.ensure_conf(spark)
    src = landing.topic_table(spark, input_dir, TOPIC_TABLE)
    both = decoded(src).select("partition", "offset", "key", "value", "name", "amount", "time", "reason")
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    # Accepted rows drop the raw value; rejected rows keep it for inspection.
    rows = both.select(
        "partition", "offset", "key", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "name", "amount", "time", "reason", status.alias("status"),
    )
    decoded_path = os.path.join(output_dir, "decoded")
    rows.write.mode("overwrite").partitionBy("status").parquet(decoded_path)
    return {
        "transactions": os.path.join(decoded_path, "status=accepted"),
        "rejects": os.path.join(decoded_path, "status=rejected"),
    }


def run_table_to_json(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the keyed balance JSON records to a changelog folder."""
    session.ensure_conf(spark)
    src = landing.topic_table(spark, input_dir, TOPIC_TABLE)
    path = os.path.join(output_dir, "balance_json")
    table_to_json(src).write.mode("overwrite").parquet(path)
    return {"balance_json": path}


# Queries over a landing folder ----------------------------------------------------------


def _src(spark: SparkSession, root: str) -> DataFrame:
    session.ensure_conf(spark)
    return landing.topic_table(spark, root, TOPIC_TABLE)


def query_account_balance(spark: SparkSession, root: str) -> DataFrame:
    out = run_account_balance(spark, root, session.run_dir(spark, "account_balance"))
    return spark.read.parquet(out["balances"])


def query_transactions_decode(spark: SparkSession, root: str) -> DataFrame:
    out = run_transactions_decode(spark, root, session.run_dir(spark, "transactions_decode"))
    return spark.read.parquet(out["transactions"]).select("partition", "offset", "key", "name", "amount", "time")


def query_transaction_rejects(spark: SparkSession, root: str) -> DataFrame:
    return transaction_rejects(_src(spark, root))


def query_keyed_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return keyed_aggregate(_src(spark, root))


def query_running_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return running_aggregate(_src(spark, root))


def query_lowest_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return lowest_running_balance(_src(spark, root))


def query_out_of_order_transactions(spark: SparkSession, root: str) -> DataFrame:
    return out_of_order_transactions(_src(spark, root))


def query_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(_src(spark, root))


def query_balance_as_of(spark: SparkSession, root: str) -> DataFrame:
    return balance_as_of(_src(spark, root), F.lit("2026-03-05T00:00:00Z").cast("timestamp"))


def query_balance_sample(spark: SparkSession, root: str) -> DataFrame:
    return balance_sample(_src(spark, root))


def query_table_to_json(spark: SparkSession, root: str) -> DataFrame:
    out = run_table_to_json(spark, root, session.run_dir(spark, "table_to_json"))
    return spark.read.parquet(out["balance_json"])


def query_generate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return generate_transactions(_src(spark, root))


def query_topic_replay(spark: SparkSession, root: str) -> DataFrame:
    return topic_replay(_src(spark, root))


def query_topic_replay_from_time(spark: SparkSession, root: str) -> DataFrame:
    return topic_replay_from_time(_src(spark, root))
