"""The job from feed to index, on posts made up for the test."""

from __future__ import annotations

import json
import os

from keyloom import session
from keyloom.plans import posts
from keyloom.sources.documents import DocumentTable
from keyloom.sources.topics import ENVELOPE_SCHEMA
from keyloom.streaming import jobs

FILTERS = [(1, "track", "Solar Kite", None, None), (2, "follow", None, 77, None), (3, "track", "rain", None, "2026-03-01 00:00:00")]


def feed(spark, rows, folder):
    """Lands (offset, id, text, author, followers) as one file of posts."""
    posts = [(offset, json.dumps({"id_str": name, "text": text, "user": {"id": author, "followers_count": followers}})) for offset, name, text, author, followers in rows]
    posts.append((rows[0][0] + 900, "{ not an object"))
    df = spark.createDataFrame(posts, "offset long, value string").selectExpr(
        "cast(null AS string) AS key", "value", "'feed-posts' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp"
    )
    df.select([f.name for f in ENVELOPE_SCHEMA]).coalesce(1).write.mode("append").parquet(folder)


def test_only_matching_posts_reach_the_index(spark, tmp_path):
    session.ensure_conf(spark)
    filters = spark.createDataFrame(FILTERS, "filter_id long, kind string, term string, user_id long, removed_at string").selectExpr("*", "timestamp'2026-02-01' AS added_at")
    source, out, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "checkpoint"))
    seed = spark.createDataFrame([("old", "kept"), ("a", "before")], "doc_id string, doc string")

    def run():
        for query in jobs.start_feed_to_index(spark, source, filters, out, checkpoint, index_seed=seed, state_partitions=2):
            query.awaitTermination()
        return {r.doc_id: r.doc if r.doc[0] != "{" else json.loads(r.doc)["text"] for r in DocumentTable(spark, f"{out}/post_index").read().collect()}

    feed(spark, [(1, "a", "a kite, solar", 1, 5000), (2, "b", "anything", 77, 5000), (3, "c", "rain", 1, 5000), (4, "d", "solar kite", 1, 10)], source)
    # Stopped after the posts have landed and before any is indexed.
    jobs.start_feed_ingest(spark, source, filters, f"{out}/feed-posts", f"{checkpoint}/landing", state_partitions=2).awaitTermination()
    expected = {"old": "kept", "a": "a kite, solar", "b": "anything"}
    assert run() == expected
    assert run() == expected  # nothing new has landed
    feed(spark, [(5, "a", "a later version on the weather", 1, 9000), (6, "b", "a later version", 77, 9000), (1, "a", "a kite, solar", 1, 5000)], source)
    assert run() == expected | {"b": "a later version"}
    landed = spark.read.parquet(f"{out}/feed-posts")
    assert sorted(r.offset for r in landed.collect()) == [1, 2, 4, 6] and landed.where("key IS NOT NULL").count() == 0


def test_equals_the_indexer_if_every_post_matches(spark, tmp_path):
    session.ensure_conf(spark)
    filters = spark.createDataFrame([(1, "track", "x", None, None)], "filter_id long, kind string, term string, user_id long, removed_at string").selectExpr("*", "timestamp'2026-02-01' AS added_at")
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    feed(spark, [(i, str(i % 7), f"x {i}", i % 3, 995 + i) for i in range(30)], source)
    for query in jobs.start_feed_to_index(spark, source, filters, out, str(tmp_path / "checkpoint"), state_partitions=2):
        query.awaitTermination()
    whole = posts.run_post_indexing(spark, spark.read.parquet(source), None, str(tmp_path / "batch"))
    rows = lambda path: sorted(map(tuple, DocumentTable(spark, path).read().collect()))
    assert rows(f"{out}/post_index") == rows(whole["index"]) != []
