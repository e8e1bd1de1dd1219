"""Post feed jobs: decoding, document ids, filters, matching and the post index.

``post_feed`` carries posts as JSON with a null key.  Values are parsed once into
a VARIANT column (see ``operators.decode.classify_posts``); the indexer's rules:

* reject null values, non-objects, posts without a ``user`` object, and posts
  whose ``user.followers_count`` is absent, null or not a number;
* a non-integer count (``2000.0``) counts as 0 followers;
* keep posts with followers > 1000;
* the document id is the top-level ``id_str`` when it is JSON text, else
  ``<topic>_<partition>_<offset>``;
* per id the last post in (timestamp, partition, offset) order wins and its value
  is stored unchanged.

The post index is a ``sources.documents.DocumentTable``; a load writes one new
load folder and never rewrites what a reader may be reading.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom import session
from keyloom.functions import json as J
from keyloom.functions.instants import parse_iso_instant_millis
from keyloom.functions.tokens import text_tokens
from keyloom.operators import decode
from keyloom.operators.joins import small_side_join
from keyloom.operators.matching import active_terms, followed_ids, match_terms
from keyloom.operators.search import ranked_search, write_search_index
from keyloom.sources import landing
from keyloom.sources.documents import DocumentTable, exists
from keyloom.sources.topics import POSITION

FEED = "post_feed"
INDEX = "post_index"
FOLLOWER_THRESHOLD = 1000


def position_id() -> Column:
    """``<topic>_<partition>_<offset>`` of a record."""
    return F.concat_ws("_", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def classified(feed: DataFrame) -> DataFrame:
    """Every distinct position, decoded by the indexer's rules (``reason`` null if readable)."""
    return decode.classify_posts(feed).dropDuplicates(POSITION)


def post_rejects(feed: DataFrame) -> DataFrame:
    value = F.when(F.col("reason").isNotNull(), F.col("value"))  # readable posts need not be shuffled
    rows = decode.classify_posts(feed).select(*POSITION, value.alias("value"), "reason").dropDuplicates(POSITION)
    return rows.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def objects(feed: DataFrame) -> DataFrame:
    """Positions whose value is a JSON object, with the parsed variant ``v``."""
    rows = feed.select(*POSITION, "timestamp", "value", J.parse_object(F.col("value")).alias("v"))
    # The object filter sits above the deduplication so it is not pushed into the
    # parse (which would then run twice).
    return rows.dropDuplicates(POSITION).where(F.col("v").isNotNull())


def object_fields(feed: DataFrame, **fields: Column) -> DataFrame:
    """Positions whose value is a JSON object, with these fields of it (read from the variant ``v``).

    Fields are read before the deduplication, whose shuffle then carries them and no JSON.
    """
    parsed = feed.select(*POSITION, J.parse_object(F.col("value")).alias("v"))
    rows = parsed.select(*POSITION, F.col("v").isNotNull().alias("is_object"), *(c.alias(name) for name, c in fields.items()))
    return rows.dropDuplicates(POSITION).where("is_object").drop("is_object")


def assign_doc_ids(feed: DataFrame) -> DataFrame:
    rows = object_fields(feed, id_str=J.text_or_null(F.col("v"), "$.id_str"))
    return rows.select(
        "partition", "offset", F.coalesce(F.col("id_str"), position_id()).alias("doc_id"),
        F.col("id_str").isNotNull().alias("from_field"),
    )


def extract_nested_int(feed: DataFrame) -> DataFrame:
    rows = object_fields(feed, followers=J.int64_or_zero(F.col("v"), "$.user.followers_count"))
    return rows.select("partition", "offset", "followers")


def _string_items(v: Column, path: str) -> Column:
    items = F.try_variant_get(v, path, "array<variant>")
    texts = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(texts, lambda x: F.try_variant_get(x, "$", "string"))


# The typed post table.  Each field is read from the JSON value by type: a field
# of another JSON type is null, never an error.
POST_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.LongType()),  # top-level integer
        T.StructField("id_str", T.StringType()),  # JSON text only
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user_id", T.LongType()),  # user.id, an integer
        T.StructField("screen_name", T.StringType()),  # user.screen_name, text
        T.StructField("followers", T.LongType()),  # user.followers_count: integer, other numbers 0
        T.StructField("share_count", T.LongType()),  # integer
        T.StructField("hashtags", T.ArrayType(T.StringType())),  # text items of entities.hashtags
        T.StructField("created_at", T.TimestampType()),  # YYYY-MM-DDThh:mm:ssZ
    ]
)


def _created_at(v: Column) -> Column:
    """The post's own time, if written as YYYY-MM-DDThh:mm:ssZ."""
    created = J.text_or_null(v, "$.created_at")
    return F.when(created.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"), parse_iso_instant_millis(created))


def json_to_table(feed: DataFrame) -> DataFrame:
    """Typed post table with the columns of ``POST_SCHEMA``; unknown fields are ignored."""
    v = F.col("v")
    return objects(feed).select(
        "partition",
        "offset",
        J.int64_or_null(v, "$.id").alias("id"),
        J.text_or_null(v, "$.id_str").alias("id_str"),
        J.text_or_null(v, "$.text").alias("text"),
        J.text_or_null(v, "$.lang").alias("lang"),
        J.int64_or_null(v, "$.user.id").alias("user_id"),
        J.text_or_null(v, "$.user.screen_name").alias("screen_name"),
        J.int64_or_zero(v, "$.user.followers_count").alias("followers"),
        J.int64_or_null(v, "$.share_count").alias("share_count"),
        _string_items(v, "$.entities.hashtags").alias("hashtags"),
        _created_at(v).alias("created_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in POST_SCHEMA.fields])


def json_rejects(feed: DataFrame) -> DataFrame:
    """Positions whose value is null or not a JSON object."""
    rows = feed.select(*POSITION, "value", J.parse_object(F.col("value")).alias("v")).where(F.col("v").isNull())
    rows = rows.dropDuplicates(POSITION)
    reason = F.when(F.col("value").isNull(), "null_value").otherwise("malformed_json")
    return rows.select("partition", "offset", "value", reason.alias("reason"))


def _written_fields(feed: DataFrame) -> DataFrame:
    """One row per top-level field of each post, its value as written (see ``functions.json.fields_as_written``)."""
    posts = feed.select(*POSITION, "value").dropDuplicates(POSITION)
    return posts.select("partition", "offset", F.inline(J.fields_as_written(F.col("value"))))


def json_to_map(feed: DataFrame) -> DataFrame:
    """One row per top-level field: the text of a JSON string, null for JSON null, else the JSON text as written."""
    return _written_fields(feed).select("partition", "offset", "field", "value")


def post_field_profile(feed: DataFrame) -> DataFrame:
    """Per field path (top level and one level into objects): posts having it, by JSON type."""
    top = _written_fields(feed)
    nested = top.where(F.col("kind") == "object").select("field", F.inline(J.fields_as_written(F.col("value"))).alias("child", "value", "child_kind"))
    paths = top.select(F.col("field").alias("path"), "kind").unionByName(
        nested.select(F.concat_ws(".", "field", "child").alias("path"), F.col("child_kind").alias("kind"))
    )
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}_count") for k in J.KINDS]
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("present"), *counts)


def filter_followers(feed: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    rows = classified(feed).where(F.col("reason").isNull() & (F.col("followers") > threshold))
    return rows.select("partition", "offset", "followers", "value")


def _post_texts(feed: DataFrame) -> DataFrame:
    rows = objects(feed)
    return rows.select(
        *POSITION, "timestamp", "value",
        J.text_or_null(F.col("v"), "$.text").alias("text"),
        J.int64_or_null(F.col("v"), "$.user.id").alias("user_id"),
    )


def track_terms(feed: DataFrame, filters: DataFrame) -> DataFrame:
    posts = _post_texts(feed).where(F.col("text").isNotNull())
    matched = match_terms(posts, active_terms(filters), "text", POSITION)
    return matched.where(F.size("filter_ids") > 0).select("partition", "offset", "filter_ids")


def follow_users(feed: DataFrame, filters: DataFrame) -> DataFrame:
    posts = _post_texts(feed).where(F.col("user_id").isNotNull())
    out = small_side_join(posts, followed_ids(filters), ["user_id"], "left_semi")
    return out.select("partition", "offset", "user_id")


def tracked_term_hits(feed: DataFrame, filters: DataFrame) -> DataFrame:
    terms = active_terms(filters)
    posts = _post_texts(feed).where(F.col("text").isNotNull())
    matched = match_terms(posts, terms, "text", POSITION)
    hits = matched.select(F.explode("filter_ids").alias("filter_id"), "user_id")
    per_term = hits.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors")
    )
    out = terms.select("filter_id", "term").join(per_term, ["filter_id"], "left")
    return out.select(
        "filter_id", "term", F.coalesce("posts", F.lit(0)).alias("posts"), F.coalesce("authors", F.lit(0)).alias("authors")
    )


def query_tokens(query: str) -> Column:
    return F.array_distinct(text_tokens(F.lit(query)))


def text_search(feed: DataFrame, query: str = "solar kite", page: int = 15) -> DataFrame:
    """The newest ``page`` posts whose text holds every query token (a top-k, not a sort)."""
    posts = _post_texts(feed).where(F.col("text").isNotNull())
    tokens = text_tokens(F.col("text"))
    hits = posts.where(F.forall(query_tokens(query), lambda q: F.array_contains(tokens, q)))
    order = [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    top = hits.orderBy(*order).limit(page)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "partition", "offset", "text")


def repeated_posts(feed: DataFrame) -> DataFrame:
    rows = objects(feed).select("timestamp", "value", J.text_or_null(F.col("v"), "$.id_str").alias("doc_id"))
    per_id = rows.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.countDistinct("value").alias("versions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_id.where(F.col("positions") >= 2)


def trending_hashtags(feed: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` hashtags by number of posts; ties in the order of the tags.

    Of the versions of a post (one document id) the last counts. Tags count in lower case, once a post.
    """
    posts = objects(feed).select(
        F.coalesce(J.text_or_null(F.col("v"), "$.id_str"), position_id()).alias("doc_id"),
        F.struct("timestamp", "partition", "offset").alias("version"),
        F.struct(F.to_date(_created_at(F.col("v"))).alias("day"), _string_items(F.col("v"), "$.entities.hashtags").alias("tags")).alias("post"),
    )
    last = posts.groupBy("doc_id").agg(F.max_by("post", "version").alias("post")).where("post.day IS NOT NULL")
    tags = last.select("post.day", F.explode(F.array_distinct(F.transform("post.tags", F.lower))).alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("posts"), "hashtag"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select("day", "rank", "hashtag", "posts")


# The post index ----------------------------------------------------------------------


def with_index_ids(posts: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Decoded posts with ``doc_id``: their id in the index, null for those that do not belong there."""
    belongs = F.col("reason").isNull() & (F.col("followers") > threshold)
    return posts.select(*POSITION, "timestamp", "value", "reason", F.when(belongs, F.coalesce(F.col("id_str"), position_id())).alias("doc_id"))


def kept_posts(feed: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Readable posts above the follower threshold with their document ids."""
    return with_index_ids(classified(feed), threshold).where("doc_id IS NOT NULL").drop("reason")


def winners(posts: DataFrame) -> DataFrame:
    """Per document id, the value of the last post in (timestamp, partition, offset) order.

    Columns: doc_id, doc and version (the winner's timestamp, partition, offset).
    """
    version = "struct(timestamp, partition, offset)"
    best = posts.groupBy("doc_id").agg(F.expr(f"max_by(struct(value AS doc, {version} AS version), {version}) AS w"))
    return best.select("doc_id", "w.doc", "w.version")


def open_index(spark: SparkSession, index_path: str, seed: DataFrame | None) -> DocumentTable:
    """Open the index table, creating it (seeded from ``seed`` docs) when it does not exist."""
    if exists(spark, index_path):
        return DocumentTable(spark, index_path)
    table = DocumentTable.create(spark, index_path, mapping={"text": "string"}, if_not_exists=True)
    if seed is not None:
        table.write_load(seed.select("doc_id", "doc"), 0)
    return table


def run_post_indexing(
    spark: SparkSession, feed: DataFrame, index_seed: DataFrame | None, output_dir: str, rejects: str = "rejects"
) -> dict[str, str]:
    """Indexer job: quarantine rejects, keep popular posts, upsert them by id into the index."""
    session.ensure_conf(spark)
    out = {"index": os.path.join(output_dir, "post_index"), "rejects": os.path.join(output_dir, rejects)}
    index = open_index(spark, out["index"], index_seed)
    post_rejects(feed).write.mode("overwrite").parquet(out["rejects"])
    written = winners(kept_posts(feed))
    index.write_load(written, index.next_load())
    return out


def post_indexing(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    feed = landing.topic_table(spark, root, FEED)
    seed = landing.table(spark, root, INDEX)
    out = run_post_indexing(spark, feed, seed, output_dir)
    return DocumentTable(spark, out["index"]).read()


def index_load_report(feed: DataFrame, index: DataFrame) -> DataFrame:
    """One row summarising a load: read, rejected, below threshold, kept, ids written/new/replaced."""
    posts = classified(feed)
    readable = F.col("reason").isNull()
    kept = readable & (F.col("followers") > FOLLOWER_THRESHOLD)
    ids = kept_posts(feed).select("doc_id").distinct()
    existing = index.select(F.col("doc_id").alias("_old")).distinct()
    id_stats = ids.join(existing, ids["doc_id"] == existing["_old"], "left").agg(
        F.count(F.lit(1)).alias("ids_written"),
        F.count(F.when(F.col("_old").isNull(), 1)).alias("ids_new"),
        F.count(F.col("_old")).alias("ids_replaced"),
    )
    return posts.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(~readable, 1)).alias("rejected"),
        F.count(F.when(readable & ~kept, 1)).alias("below_threshold"),
        F.count(F.when(kept, 1)).alias("kept"),
    ).select(
        "*",
        id_stats.select("ids_written").scalar().alias("ids_written"),
        id_stats.select("ids_new").scalar().alias("ids_new"),
        id_stats.select("ids_replaced").scalar().alias("ids_replaced"),
    )


def index_search(index: DataFrame, query: str = "harbor") -> DataFrame:
    """Stored documents whose ``text`` field holds every query token."""
    docs = index.select("doc_id", J.text_or_null(J.parse_object(F.col("doc")), "$.text").alias("text"))
    tokens = text_tokens(F.col("text"))
    return docs.where(F.col("text").isNotNull() & F.forall(query_tokens(query), lambda q: F.array_contains(tokens, q)))


def doc_upsert(feed: DataFrame, index: DocumentTable) -> DataFrame:
    """Upsert every post with a text ``id_str`` (no follower filter); return the index with ``written``."""
    rows = objects(feed).select(*POSITION, "timestamp", "value", J.text_or_null(F.col("v"), "$.id_str").alias("doc_id"))
    posts = rows.where(F.col("doc_id").isNotNull())
    written_ids = index.upsert(
        posts.select("doc_id", F.col("value").alias("doc"), F.struct("timestamp", "partition", "offset").alias("version"))
    )
    current = index.read()
    flags = written_ids.select("doc_id", F.lit(True).alias("written"))
    out = current.join(flags, "doc_id", "left")
    return out.select("doc_id", "doc", F.coalesce(F.col("written"), F.lit(False)).alias("written"))


def doc_append(feed: DataFrame, table: DocumentTable) -> DataFrame:
    """Append every parseable post under its source position id; repeats of a position add nothing."""
    docs = objects(feed).select(position_id().alias("doc_id"), F.col("value").alias("doc"))
    table.append(docs)
    return table.read()


# Queries over a landing folder ----------------------------------------------------------


def _feed(spark: SparkSession, root: str) -> DataFrame:
    session.ensure_conf(spark)
    return landing.topic_table(spark, root, FEED)


def query_post_rejects(spark: SparkSession, root: str) -> DataFrame:
    return post_rejects(_feed(spark, root))


def query_assign_doc_ids(spark: SparkSession, root: str) -> DataFrame:
    return assign_doc_ids(_feed(spark, root))


def query_extract_nested_int(spark: SparkSession, root: str) -> DataFrame:
    return extract_nested_int(_feed(spark, root))


def run_json_to_table(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the typed post table and the unreadable values to separate tables."""
    feed = _feed(spark, input_dir)
    out = {n: os.path.join(output_dir, n) for n in ("posts", "rejects")}
    json_to_table(feed).write.mode("overwrite").parquet(out["posts"])
    json_rejects(feed).write.mode("overwrite").parquet(out["rejects"])
    return out


def query_json_to_table(spark: SparkSession, root: str) -> DataFrame:
    out = run_json_to_table(spark, root, session.run_dir(spark, "json_to_table"))
    return spark.read.parquet(out["posts"])


def query_json_to_map(spark: SparkSession, root: str) -> DataFrame:
    return json_to_map(_feed(spark, root))


def query_post_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return post_field_profile(_feed(spark, root))


def query_filter_followers(spark: SparkSession, root: str) -> DataFrame:
    return filter_followers(_feed(spark, root))


def query_track_terms(spark: SparkSession, root: str) -> DataFrame:
    return track_terms(_feed(spark, root), landing.table(spark, root, "feed_filters"))


def query_follow_users(spark: SparkSession, root: str) -> DataFrame:
    return follow_users(_feed(spark, root), landing.table(spark, root, "feed_filters"))


def query_tracked_term_hits(spark: SparkSession, root: str) -> DataFrame:
    return tracked_term_hits(_feed(spark, root), landing.table(spark, root, "feed_filters"))


def query_text_search(spark: SparkSession, root: str) -> DataFrame:
    return text_search(_feed(spark, root))


def query_repeated_posts(spark: SparkSession, root: str) -> DataFrame:
    return repeated_posts(_feed(spark, root))


def query_post_indexing(spark: SparkSession, root: str) -> DataFrame:
    _feed(spark, root)
    return post_indexing(spark, root, session.run_dir(spark, "post_indexing"))


def query_index_load_report(spark: SparkSession, root: str) -> DataFrame:
    return index_load_report(_feed(spark, root), landing.table(spark, root, INDEX))


def query_index_search(spark: SparkSession, root: str) -> DataFrame:
    _feed(spark, root)
    return index_search(post_indexing(spark, root, session.run_dir(spark, "index_search")))


def query_doc_upsert(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    index = open_index(spark, os.path.join(session.run_dir(spark, "doc_upsert"), "post_index"), landing.table(spark, root, INDEX))
    return doc_upsert(feed, index)


def query_doc_append(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    table = DocumentTable.create(spark, os.path.join(session.run_dir(spark, "doc_append"), "posts"))
    return doc_append(feed, table)


# Resuming from a consumer group's committed positions ------------------------------------

INDEXER_GROUP = "post-indexer"
FEED_TOPIC = "feed-posts"


def committed_starts(commits: DataFrame, group: str = INDEXER_GROUP, topic: str = FEED_TOPIC) -> DataFrame:
    """Start offset per partition: the group's latest commit by time, the largest offset on a tie."""
    from keyloom.plans.health import latest_commits

    mine = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return latest_commits(mine).select("topic", "partition", F.col("committed_offset").alias("_start"))


def start_positions(feed: DataFrame, commits: DataFrame, group: str = INDEXER_GROUP, topic: str = FEED_TOPIC) -> DataFrame:
    """topic, partition, start_offset: the group's commit, or the end of a partition that it never committed."""
    ends = feed.where(F.col("topic") == topic).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    starts = ends.join(committed_starts(commits, group, topic), ["topic", "partition"], "full")
    return starts.select("topic", "partition", F.coalesce("_start", "end").alias("start_offset"))


def progress_after(feed: DataFrame, starts: DataFrame) -> DataFrame:
    """``starts`` with records, the positions from there on, and committed_offset, where the next run starts."""
    read = small_side_join(feed.select(*POSITION), starts, ["topic", "partition"], "inner").where("offset >= start_offset").distinct()
    read = read.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("next"))
    return starts.join(read, ["topic", "partition"], "left").select(
        *starts.columns, F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("next", "start_offset").alias("committed_offset")
    )


def run_post_indexing_resume(
    spark: SparkSession, root: str, output_dir: str, group: str = INDEXER_GROUP
) -> dict[str, str]:
    """Restart the indexer at the group's commits, load the rest, then commit the new positions.

    Commits are those of the landing folder and those that earlier runs left in ``output_dir``. Every partition is committed
    after the index load has succeeded, also one without new records: records that land later are
    read by the next run. Each run's rejects have a folder of their own.
    """
    session.ensure_conf(spark)
    commits = landing.table(spark, root, "consumer_commits").distinct()
    kept = os.path.join(output_dir, "commits")
    if exists(spark, kept):
        commits = commits.unionByName(spark.read.parquet(kept).select(commits.columns))
    feed = landing.topic_table(spark, root, FEED)
    starts = start_positions(feed, commits, group)
    rest = small_side_join(feed, starts, ["topic", "partition"], "inner").where("offset >= start_offset").drop("start_offset")
    run = f"run={commits.count()}"
    out = run_post_indexing(spark, rest, landing.table(spark, root, INDEX), output_dir, os.path.join("resumed_rejects", run))
    latest = commits.agg(F.max("commit_time")).first()[0]
    time = F.greatest(F.current_timestamp(), F.lit(latest).cast("timestamp") + F.expr("INTERVAL 1 MILLISECOND"))
    new = progress_after(feed, starts).select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
        time.alias("commit_time"), F.lit(None).cast("string").alias("metadata"), "start_offset", "records",
    )
    new.write.mode("append").parquet(kept)
    return out | {"commits": kept}


def query_post_indexing_resume(spark: SparkSession, root: str) -> DataFrame:
    out = run_post_indexing_resume(spark, root, session.run_dir(spark, "post_indexing_resume"))
    return DocumentTable(spark, out["index"]).read()


def query_post_indexing_progress(spark: SparkSession, root: str) -> DataFrame:
    out = run_post_indexing_resume(spark, root, session.run_dir(spark, "post_indexing_progress"))
    return spark.read.parquet(out["commits"]).select("partition", "start_offset", "records", "committed_offset")


def index_repair(feed: DataFrame, index: DocumentTable, report: str) -> DataFrame:
    """Write the posts again that ``index`` should hold after the whole ``feed`` and doesn't; returns doc_id, problem and doc.

    ``problem`` is missing or outdated. The findings go to the folder ``report`` first, and from there into the index as one
    load, so both agree. Nothing else in the index changes, and no committed position.
    """
    spark = feed.sparkSession
    stored = index.read().select("doc_id", F.col("doc").alias("_stored"), F.lit(True).alias("_there"))
    found = winners(kept_posts(feed)).join(stored, "doc_id", "left").where(~F.col("doc").eqNullSafe(F.col("_stored")))
    problem = F.when(F.col("_there"), "outdated").otherwise("missing")
    found.select("doc_id", problem.alias("problem"), "doc", "version").write.parquet(report)
    lost = spark.read.parquet(report)
    index.write_load(lost, index.next_load())
    return lost.select("doc_id", "problem", "doc")


def query_index_repair(spark: SparkSession, root: str) -> DataFrame:
    """What a run resumed from the committed positions has left out of the index, written again."""
    folder = session.run_dir(spark, "index_repair")
    resumed = run_post_indexing_resume(spark, root, folder)
    return index_repair(_feed(spark, root), DocumentTable(spark, resumed["index"]), os.path.join(folder, "repaired"))


def query_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant stored posts for each tracked term, from a search index over the post index."""
    _feed(spark, root)
    folder = session.run_dir(spark, "ranked_search")
    docs = post_indexing(spark, root, folder).select("doc_id", J.text_or_null(J.parse_object(F.col("doc")), "$.text").alias("text"))
    write_search_index(docs, os.path.join(folder, "search"))
    terms = active_terms(landing.table(spark, root, "feed_filters")).select(F.col("filter_id").alias("query_id"), "tokens")
    return ranked_search(spark, os.path.join(folder, "search"), terms).withColumnRenamed("query_id", "filter_id")


def query_trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return trending_hashtags(_feed(spark, root))


def query_doc_table_create(spark: SparkSession, root: str) -> DataFrame:
    """A new document table with declared fields, filled with the post index."""
    _feed(spark, root)
    folder = session.run_dir(spark, "doc_table_create")
    declared = {"text": "string", "lang": "string", "share_count": "bigint"}
    table = DocumentTable.create(spark, os.path.join(folder, "posts"), declared)
    table.write_load(post_indexing(spark, root, folder), table.next_load())
    return table.read_mapped().select("doc_id", *declared, "doc")
