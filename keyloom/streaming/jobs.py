"""Streaming forms of the jobs, resumable from a checkpoint.

Each ``start_*`` function reads a topic as it grows -- landed Parquet files with the
envelope schema, or a broker subscription given as options -- applies
the batch job's rules, and publishes through an idempotent sink
(``streaming.sinks``).  Options:

* ``checkpoint`` -- the query's checkpoint folder; restarting with the same folder
  resumes after the last recorded micro-batch;
* ``files_per_trigger`` -- how many landed files one micro-batch reads;
* ``records_per_batch`` -- how many records one micro-batch reads at most, whatever the files' sizes;
* ``available_now`` -- process what has landed, in bounded micro-batches, then stop;
* ``on_batch_written`` -- called with the batch id after a batch's output is
  written and before its progress is recorded (for metrics);
* ``state_partitions`` -- partitions of the query's shuffles and state stores
  (default: the session's ``spark.sql.shuffle.partitions``), fixed at first start.

State (positions seen, counts per word or account, current vote per user, current
profile per user) lives in the state store, so it survives restarts.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import StreamingQueryException

from keyloom import session
from keyloom.functions.instants import epoch
from keyloom.functions.tokens import word_tokens
from keyloom.operators import decode
from keyloom.plans import colors, posts
from keyloom.plans.transactions import balance_json
from keyloom.sources.broker import read_broker
from keyloom.sources.documents import DocumentTable
from keyloom.sources.topics import ENVELOPE_SCHEMA, POSITION
from keyloom.streaming import folds, record_source
from keyloom.operators.matching import active_terms, followed_ids, match_terms
from keyloom.streaming.sinks import BatchHook, write_batch

# The record source runs in Python workers; ship it by value so that executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(record_source)


#: Settings of queries whose batches are so small that compiling and adapting their plans takes longer than running them.
SMALL_BATCHES = {"spark.sql.codegen.wholeStage": "false", "spark.sql.adaptive.enabled": "false"}


def read_stream(spark: SparkSession, source: str | Mapping[str, str], files_per_trigger: int = 1) -> DataFrame:
    """A topic as a stream of envelope rows.

    ``source`` is a folder where topic files land, or the options of a broker
    subscription (see ``sources.broker.read_options``; bound micro-batches there
    with ``maxOffsetsPerTrigger``).
    """
    if isinstance(source, Mapping):
        return read_broker(spark, source, stream=True)
    return spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def read_records(
    spark: SparkSession, source: str | Mapping[str, str], records_per_batch: int, writer: str | None = None
) -> DataFrame:
    """A topic as a stream whose micro-batches hold ``records_per_batch`` records at most; ``source`` as for ``read_stream``.

    ``writer`` is the checkpoint folder of the streaming query that writes the topic folder, if one does: only what it has committed is read.
    """
    if isinstance(source, Mapping):
        return read_broker(spark, {"maxOffsetsPerTrigger": str(records_per_batch), **source}, stream=True)
    spark.dataSource.register(record_source.RecordSource)
    reader = spark.readStream.format(record_source.FORMAT).option("path", source).option("records", records_per_batch)
    if writer is not None:
        reader = reader.option("writer", writer)
    return reader.option("columns", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENVELOPE_SCHEMA)).load()


def _start(
    df: DataFrame, checkpoint: str, handler, available_now: bool, mode: str = "update",
    state_partitions: int | None = None, by_records: bool = False, settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    settings = dict(settings or {})
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now and by_records:
        # Spark's own trigger for this would take one batch from such a source and stop.
        query = _start_with(df.sparkSession, writer.trigger(processingTime="0 seconds").start, settings)
        threading.Thread(target=_stop_when_read, args=(query,), daemon=True).start()
        return query
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _start_with(df.sparkSession, writer.start, settings)


def _stop_when_read(query: StreamingQuery) -> None:
    try:
        query.processAllAvailable()
    except StreamingQueryException:
        return  # whoever awaits the query gets the error
    query.stop()


def _start_with(spark: SparkSession, start, settings: Mapping[str, str]):
    """Start a query under its own session settings, such as the number of its state partitions.

    A query records these in its checkpoint on first start and keeps them across restarts; it clones
    the session when it starts, so they apply to it alone.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _publisher(path: str, hook: BatchHook | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if hook is not None:
            hook(batch_id)

    return handle


# Word count -----------------------------------------------------------------------------


def start_word_count(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, on_batch_written: BatchHook | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running word count; publishes each changed word's new count per micro-batch to ``output``."""
    lines = read_stream(spark, source, files_per_trigger).dropDuplicates(POSITION)
    lines = lines.where(F.col("value").isNotNull())
    counts = lines.select(F.explode(word_tokens(F.col("value"))).alias("word")).groupBy("word").count()
    return _start(counts, checkpoint, _publisher(output, on_batch_written), available_now, state_partitions=state_partitions)


# Account balance ----------------------------------------------------------------------


def start_account_balance(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, on_batch_written: BatchHook | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Exactly-once balances: publishes (key, count, balance, time) and the keyed JSON per batch.

    Writes ``output/balances`` and ``output/changelog`` (key, value JSON). The query's progress reports
    the records read and those rejected as ``observedMetrics["transactions"]``.
    """
    session.ensure_conf(spark)
    raw = read_stream(spark, source, files_per_trigger).where(F.col("key").isNotNull())
    decoded = decode.classify_transactions(raw).select(*POSITION, "key", "amount", F.unix_micros("time").alias("time"), "reason")
    # Counted between the decoding and the filter: a filter right on the decoding would be pushed into it and repeat it many times over.
    counted = decoded.observe("transactions", F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"))
    accepted = counted.where(F.col("reason").isNull())
    bal = folds.first_seen(accepted, POSITION, ["key", "amount", "time"]).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        F.timestamp_micros(F.max("time")).alias("time"),
    )
    balances, changelog = os.path.join(output, "balances"), os.path.join(output, "changelog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("key", "count", "balance", F.greatest(F.col("time"), epoch()).alias("time"))
        out.persist()
        try:
            write_batch(out, balances, batch_id)
            write_batch(balance_json(out), changelog, batch_id)
        finally:
            out.unpersist()
        if on_batch_written is not None:
            on_batch_written(batch_id)

    return _start(bal, checkpoint, handle, available_now, state_partitions=state_partitions, settings=folds.STATE_STORE)


# Folds that the caller supplies ------------------------------------------------------------


def start_transaction_fold(
    spark: SparkSession, source: str, output: str, checkpoint: str, start: dict, step: Callable[[dict, dict], dict], state: str,
    running: bool = True, files_per_trigger: int = 1, available_now: bool = True, on_batch_written: BatchHook | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Fold each account's accepted transactions as they arrive, by any ``step`` (see ``streaming.folds.fold_stream``).

    Publishes partition, offset, key, amount and the fields of the value after each transaction; ``running=False``: after an account's last one in the micro-batch.
    The query's progress reports the records read and those rejected as ``observedMetrics["transactions"]``.
    """
    session.ensure_conf(spark)
    raw = read_stream(spark, source, files_per_trigger).where(F.col("key").isNotNull())
    decoded = decode.classify_transactions(raw).select("partition", "offset", "key", "amount", "reason")
    # Counted between the decoding and the filter: a filter right on the decoding would be pushed into it and repeat it many times over.
    counted = decoded.observe("transactions", F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"))
    accepted = counted.where(F.col("reason").isNull()).drop("reason")
    folded = folds.fold_stream(accepted, "key", ["partition", "offset"], start, step, state, running)
    return _start(
        folded, checkpoint, _publisher(output, on_batch_written), available_now, mode="append", state_partitions=state_partitions, settings=folds.STATE_STORE
    )


# Favourite colour ------------------------------------------------------------------------

# A user's current vote, where it stands in the log, and the colour that the last record took it from.
_NO_VOTE = {"at": -(2**62), "at_partition": -1, "at_offset": -1, "current": None, "left_color": None, "counted": False}
_VOTE = "at long, at_partition int, at_offset long, current string, left_color string, counted boolean"


def follow_vote(state: dict, vote: dict) -> dict:
    """A vote later than the current one replaces it; an earlier one, or a repeat, counts for nothing."""
    if (vote["ts"], vote["partition"], vote["offset"]) <= (state["at"], state["at_partition"], state["at_offset"]):
        return {**state, "counted": False}
    return {"at": vote["ts"], "at_partition": vote["partition"], "at_offset": vote["offset"], "current": vote["color"], "left_color": state["current"], "counted": True}


def start_favourite_color_count(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, on_batch_written: BatchHook | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Colour counts that fall when a user moves; publishes changed colours (zero included)."""
    votes = colors.counted_votes(read_stream(spark, source, files_per_trigger))
    votes = votes.select("user", F.unix_micros("timestamp").alias("ts"), "partition", "offset", "color")
    folded = folds.fold_stream(votes, "user", ["ts", "partition", "offset"], _NO_VOTE, follow_vote, _VOTE, once=False)
    # A vote that counts for nothing still gets its colour published.
    deltas = folded.select(F.inline(F.expr(
        "array(struct(color, IF(counted, 1L, 0L) AS delta), struct(left_color AS color, IF(counted, -1L, 0L) AS delta))"
    ))).where(F.col("color").isNotNull())
    counts = deltas.groupBy("color").agg(F.sum("delta").cast("long").alias("count"))
    return _start(
        counts, checkpoint, _publisher(output, on_batch_written), available_now, state_partitions=state_partitions, settings=folds.STATE_STORE
    )


# Purchase enrichment ---------------------------------------------------------------------

# A user's profile, and where it stands in the changelog.
_NO_PROFILE = {"at": -(2**62), "at_partition": -1, "at_offset": -1, "profile": None}
_PROFILE = "at long, at_partition int, at_offset long, profile string"


def follow_profile(state: dict, record: dict) -> dict:
    """A profile record later than the current one replaces it; a purchase changes nothing."""
    if record["side"] == 1 or (record["ts"], record["partition"], record["offset"]) <= (state["at"], state["at_partition"], state["at_offset"]):
        return state
    return {"at": record["ts"], "at_partition": record["partition"], "at_offset": record["offset"], "profile": record["value"]}


def start_purchase_enrichment(
    spark: SparkSession, profiles_source: str, purchases_source: str, output: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, on_batch_written: BatchHook | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Both enrichments from one read: ``output/left`` and ``output/inner``, each row once."""
    prof = read_stream(spark, profiles_source, files_per_trigger).where(F.col("key").isNotNull())
    pur = read_stream(spark, purchases_source, files_per_trigger).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )

    def shape(df: DataFrame, side: int) -> DataFrame:
        df = df.dropDuplicates(POSITION)
        return df.select(
            F.col("key").alias("user"), F.unix_micros("timestamp").alias("ts"), F.lit(side).alias("side"),
            "partition", "offset", "value",
        )

    both = shape(prof, 0).unionByName(shape(pur, 1))
    # In time order, profiles first: a purchase sees the profile that was current when it was made.
    folded = folds.fold_stream(both, "user", ["ts", "side", "partition", "offset"], _NO_PROFILE, follow_profile, _PROFILE, once=False)
    enriched = folded.where(F.col("side") == 1).select("partition", "offset", "user", F.col("value").alias("purchase"), "profile")
    left_path, inner_path = os.path.join(output, "left"), os.path.join(output, "inner")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rendered = batch.select(
            "partition", "offset", "user", "purchase", "profile",
            F.when(F.col("profile").isNull(), F.concat(F.lit("Purchase="), "purchase", F.lit(",UserInfo=null")))
            .otherwise(F.concat(F.lit("Purchase="), "purchase", F.lit(",UserInfo=["), "profile", F.lit("]")))
            .alias("value"),
        )
        rendered.persist()
        try:
            write_batch(rendered, left_path, batch_id)
            write_batch(rendered.where(F.col("profile").isNotNull()), inner_path, batch_id)
        finally:
            rendered.unpersist()
        if on_batch_written is not None:
            on_batch_written(batch_id)

    return _start(
        enriched, checkpoint, handle, available_now, mode="append", state_partitions=state_partitions, settings=folds.STATE_STORE
    )


# Post indexing ------------------------------------------------------------------------------


def start_post_indexing(
    spark: SparkSession, source: str, index_path: str, rejects: str, checkpoint: str,
    index_seed: DataFrame | None = None, records_per_batch: int = 50, available_now: bool = True,
    on_batch_written: BatchHook | None = None, state_partitions: int | None = None, writer: str | None = None,
) -> StreamingQuery:
    """Incremental indexer: each micro-batch is upserted into the index before its progress is recorded.

    Each stream has load numbers of its own, one for each micro-batch, so a re-run batch rewrites
    its own load and no other writer's.  A batch with no kept post still writes
    an empty load and advances. ``writer``: see ``read_records``.
    """
    session.ensure_conf(spark)
    index = posts.open_index(spark, index_path, index_seed)
    first = index.stream_load(checkpoint)
    # Decoded in the stream itself, so the rules are set up once and not for each of many small batches.
    decoded = posts.with_index_ids(decode.classify_posts(read_records(spark, source, records_per_batch, writer)))
    tasks = 1 + records_per_batch // 10_000  # a small batch is one task's work and needs no shuffle

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.coalesce(tasks).dropDuplicates(POSITION).persist()
        try:
            # Both outputs at once: the time of a small batch is that of starting and committing its writes.
            with ThreadPoolExecutor(1) as other:
                rejected = batch.where("reason IS NOT NULL").select("partition", "offset", "value", "reason")
                quarantined = other.submit(inheritable_thread_target(batch.sparkSession)(write_batch), rejected, rejects, batch_id)
                index.write_load(posts.winners(batch.where("doc_id IS NOT NULL")), first + batch_id)
                quarantined.result()
        finally:
            batch.unpersist()
        if on_batch_written is not None:
            on_batch_written(batch_id)

    return _start(
        decoded, checkpoint, handle, available_now, mode="append", state_partitions=state_partitions,
        by_records=not isinstance(source, Mapping), settings=SMALL_BATCHES if tasks == 1 else None,
    )


# Feed ingestion -----------------------------------------------------------------------------


def start_feed_ingest(
    spark: SparkSession, source: str, filters: DataFrame, topic_path: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Land posts that mention an active tracked term or come from a followed author.

    Writes envelope rows (null key, value unchanged, source position) to the post
    topic folder, one ``batch_id`` folder for each micro-batch.  Filters are read when the query starts.
    """
    session.ensure_conf(spark)
    feed = read_stream(spark, source, files_per_trigger).dropDuplicates(POSITION)
    terms, authors = active_terms(filters), followed_ids(filters).withColumn("_followed", F.lit(True))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*POSITION, "timestamp", "value", posts.J.parse_object(F.col("value")).alias("v")).select(
            *POSITION, "timestamp", "value",
            posts.J.text_or_null(F.col("v"), "$.text").alias("text"),
            posts.J.int64_or_null(F.col("v"), "$.user.id").alias("user_id"),
        )
        matched = match_terms(rows, terms, "text", POSITION).join(authors, "user_id", "left")
        keep = (F.size("filter_ids") > 0) | F.coalesce(F.col("_followed"), F.lit(False))
        landed = matched.where(keep).select(
            F.lit(None).cast("string").alias("key"), "value", "topic", "partition", "offset", "timestamp"
        )
        write_batch(landed, topic_path, batch_id)

    return _start(feed, checkpoint, land, available_now, mode="append", state_partitions=state_partitions)


# The whole feed job ---------------------------------------------------------------------------


def start_feed_to_index(
    spark: SparkSession, source: str, filters: DataFrame, output: str, checkpoint: str,
    index_seed: DataFrame | None = None, files_per_trigger: int = 1, records_per_batch: int = 50, available_now: bool = True,
    on_batch_written: BatchHook | None = None, state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """From the feed to the index: two queries in a chain, both resumable from ``checkpoint``.

    The first lands the posts that match the filters on the post topic (``output/feed-posts``), as
    ``start_feed_ingest`` does. The second indexes what the first has committed there (``output/post_index``, ``output/rejects``), as
    ``start_post_indexing`` does, so a post that matches no filter never reaches the index. With ``available_now`` the second
    starts when the first has ended, otherwise both run at once. Returns both.
    """
    topic, landed = os.path.join(output, "feed-posts"), os.path.join(checkpoint, "landing")
    landing = start_feed_ingest(
        spark, source, filters, topic, landed, files_per_trigger=files_per_trigger, available_now=available_now, state_partitions=state_partitions
    )
    if available_now:
        landing.awaitTermination()
    indexing = start_post_indexing(
        spark, topic, os.path.join(output, "post_index"), os.path.join(output, "rejects"), os.path.join(checkpoint, "indexing"), index_seed=index_seed,
        records_per_batch=records_per_batch, available_now=available_now, on_batch_written=on_batch_written, state_partitions=state_partitions, writer=landed,
    )
    return [landing, indexing]


# Tap -----------------------------------------------------------------------------------------


def tap(df: DataFrame, name: str = "tap") -> DataFrame:
    """Pass records through unchanged while reporting per micro-batch counts as observed metrics.

    Metrics (rows, smallest and largest offset, null values) appear in each
    ``StreamingQueryProgress.observedMetrics[name]``.
    """
    return df.observe(
        name,
        F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )



# Live enrichment ------------------------------------------------------------------------


def start_profile_table(
    spark: SparkSession, profiles_source: str, table_path: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a current-profile table from the profile changelog, one load per micro-batch.

    Each batch writes, per user, its last record in log order (partition, offset),
    deletes included (a null document), as a load of its own of a document
    table whose version is the record's log position.
    """
    table = DocumentTable.create(spark, table_path, if_not_exists=True)
    first = table.stream_load(checkpoint)
    log = read_stream(spark, profiles_source, files_per_trigger).where(F.col("key").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = F.struct(
            F.lit(None).cast("timestamp").alias("timestamp"), F.col("partition"), F.col("offset")
        )
        rows = batch.select(F.col("key").alias("doc_id"), F.col("value").alias("doc"), version.alias("version"))
        last = rows.groupBy("doc_id").agg(F.max_by(F.struct("doc", "version"), F.col("version")).alias("w"))
        table.write_load(last.select("doc_id", "w.doc", "w.version"), first + batch_id)

    return _start(log, checkpoint, handle, available_now, mode="append", state_partitions=state_partitions)


def start_live_enrichment(
    spark: SparkSession, purchases_source: str, table_path: str, output: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Enrich each micro-batch of purchases with the profile table as it stands when the batch runs.

    The table is maintained by a separate query (``start_profile_table``); the two
    are not aligned in time, so a purchase sees whatever profile the table held
    when its batch was processed.  Writes ``output/left`` and ``output/inner``.
    """
    table = DocumentTable(spark, table_path)
    purchases = read_stream(spark, purchases_source, files_per_trigger)
    purchases = purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull()).dropDuplicates(POSITION)
    left_path, inner_path = os.path.join(output, "left"), os.path.join(output, "inner")

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot = table.read().where(F.col("doc").isNotNull()).select(F.col("doc_id").alias("key"), F.col("doc").alias("profile"))
        joined = batch.join(snapshot, "key", "left")
        rendered = joined.select(
            "partition", "offset", F.col("key").alias("user"), F.col("value").alias("purchase"), "profile",
            F.when(F.col("profile").isNull(), F.concat(F.lit("Purchase="), "value", F.lit(",UserInfo=null")))
            .otherwise(F.concat(F.lit("Purchase="), "value", F.lit(",UserInfo=["), "profile", F.lit("]")))
            .alias("value"),
        )
        rendered.persist()
        try:
            write_batch(rendered, left_path, batch_id)
            write_batch(rendered.where(F.col("profile").isNotNull()), inner_path, batch_id)
        finally:
            rendered.unpersist()

    return _start(purchases, checkpoint, handle, available_now, mode="append", state_partitions=state_partitions)
