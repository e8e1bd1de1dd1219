"""Post feed and post index jobs against the DuckDB reference SQL and hand-made posts."""

from __future__ import annotations

import os

import pytest
from row_checks import assert_same_rows, rows_of
from pyspark.sql import functions as F

from keyloom import session
from keyloom.plans import posts as ps
from keyloom.plans import posts_sql as sql
from keyloom.sources import landing
from keyloom.sources.documents import DocumentTable
from keyloom.sources.topics import ENVELOPE_SCHEMA

FEED_ONLY = [
    ("post_rejects", ps.post_rejects, sql.POST_REJECTS),
    ("assign_doc_ids", ps.assign_doc_ids, sql.ASSIGN_DOC_IDS),
    ("extract_nested_int", ps.extract_nested_int, sql.EXTRACT_NESTED_INT),
    ("filter_followers", ps.filter_followers, sql.FILTER_FOLLOWERS),
    ("repeated_posts", ps.repeated_posts, sql.REPEATED_POSTS),
    ("text_search", ps.text_search, sql.TEXT_SEARCH),
]
WITH_FILTERS = [
    ("track_terms", ps.track_terms, sql.TRACK_TERMS),
    ("tracked_term_hits", ps.tracked_term_hits, sql.TRACKED_TERM_HITS),
    ("follow_users", ps.follow_users, sql.FOLLOW_USERS),
]


@pytest.mark.parametrize("name,job,reference", FEED_ONLY, ids=[c[0] for c in FEED_ONLY])
def test_feed_jobs(spark, sf001, duck, name, job, reference):
    session.ensure_conf(spark)
    assert_same_rows(job(landing.topic_table(spark, sf001, "post_feed")), duck(reference, sf001))


@pytest.mark.parametrize("name,job,reference", WITH_FILTERS, ids=[c[0] for c in WITH_FILTERS])
def test_filter_jobs(spark, sf001, duck, name, job, reference):
    session.ensure_conf(spark)
    feed = landing.topic_table(spark, sf001, "post_feed")
    filters = landing.table(spark, sf001, "feed_filters")
    assert_same_rows(job(feed, filters), duck(reference, sf001))


def test_post_index_load(spark, sf001, duck, tmp_path):
    session.ensure_conf(spark)
    got = ps.post_indexing(spark, sf001, str(tmp_path / "run1"))
    assert_same_rows(got, duck(sql.POST_INDEXING, sf001))
    assert_same_rows(ps.index_search(got), duck(sql.INDEX_SEARCH, sf001))
    feed = landing.topic_table(spark, sf001, "post_feed")
    report = ps.index_load_report(feed, landing.table(spark, sf001, "post_index"))
    assert_same_rows(report, duck(sql.INDEX_LOAD_REPORT, sf001))
    # Loading the same input again changes nothing.
    out = ps.run_post_indexing(spark, feed, None, str(tmp_path / "run1"))
    again = DocumentTable(spark, out["index"]).read()
    assert rows_of(again) == rows_of(got)


def test_doc_upsert_and_append(spark, sf001, duck, tmp_path):
    session.ensure_conf(spark)
    feed = landing.topic_table(spark, sf001, "post_feed")
    index = ps.open_index(spark, str(tmp_path / "idx"), landing.table(spark, sf001, "post_index"))
    assert_same_rows(ps.doc_upsert(feed, index), duck(sql.DOC_UPSERT, sf001))
    table = DocumentTable.create(spark, str(tmp_path / "docs"))
    assert_same_rows(ps.doc_append(feed, table), duck(sql.DOC_APPEND, sf001))
    with pytest.raises(FileExistsError):
        DocumentTable.create(spark, str(tmp_path / "docs"))


def test_document_table_mapping(spark, tmp_path):
    """Undeclared fields stay data; a repeated append keeps both documents."""
    session.ensure_conf(spark)
    path = os.path.join(str(tmp_path), "people")
    table = DocumentTable.create(spark, path, mapping={"name": "string", "age": "int"})
    doc = '{"id":1,"name":"n","age":30}'
    for i in range(2):
        table.append(spark.createDataFrame([(f"people_0_{i}", doc)], "doc_id string, doc string"))
    rows = table.read_mapped().collect()
    assert len(rows) == 2 and {(r["name"], r["age"]) for r in rows} == {("n", 30)}


def test_indexer_rules_on_hand_made_posts(spark):
    session.ensure_conf(spark)
    posts = [
        '{"id_str":"10","text":"a","user":{"id":1,"followers_count":1001}}',
        '{"id_str":"11","text":"a","user":{"id":1,"followers_count":1000}}',
        '{"text":"a","user":{"id":1,"followers_count":5000}}',
        '{"id_str":12,"text":"a","user":{"id":1,"followers_count":5000}}',
        '{"id_str":"10","text":"b","user":{"id":1,"followers_count":2000}}',
        '{"id_str":"10","text":"c","user":{"id":1,"followers_count":3}}',
        '{"id_str":"13","text":"a","user":{"id":1,"followers_count":2000.0}}',
        '{"id_str":"14","text":"a","user":{"id":1,"followers_count":"2000"}}',
        '{"id_str":"15","text":"a"}',
        '{"id_str":"16",',
        None,
    ]
    rows = [(None, v, "posts", 0, i, None) for i, v in enumerate(posts)]
    feed = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_micros(F.col("offset")))
    docs = dict(rows_of(ps.winners(ps.kept_posts(feed)), ["doc_id", "doc"]))
    assert set(docs) == {"10", "posts_0_2", "posts_0_3"}
    assert '"text":"b"' in docs["10"]
    reasons = dict(rows_of(ps.post_rejects(feed), ["offset", "reason"]))
    assert reasons == {7: "bad_followers", 8: "missing_user", 9: "malformed_json", 10: "null_value"}
    followers = dict(rows_of(ps.extract_nested_int(feed), ["offset", "followers"]))
    assert followers[6] == 0 and followers[7] is None and followers[0] == 1001


SHAPES = [
    ("json_to_map", ps.json_to_map, sql.JSON_TO_MAP),
    ("post_field_profile", ps.post_field_profile, sql.POST_FIELD_PROFILE),
    ("json_to_table", ps.json_to_table, sql.JSON_TO_TABLE),
]


@pytest.mark.parametrize("name,job,reference", SHAPES, ids=[c[0] for c in SHAPES])
def test_shape_jobs(spark, sf001, duck, name, job, reference):
    session.ensure_conf(spark)
    assert_same_rows(job(landing.topic_table(spark, sf001, "post_feed")), duck(reference, sf001))


def test_resume_from_commits(spark, sf001, duck):
    session.ensure_conf(spark)
    assert_same_rows(ps.query_post_indexing_resume(spark, sf001), duck(sql.POST_INDEXING_RESUME, sf001))


def test_json_shapes_on_hand_made_posts(spark):
    session.ensure_conf(spark)
    posts = ['{"a":1,"b":"x","c":2000.0,"d":null,"e":{"f":true},"a":2}', '{}', '[1]', "oops", None]
    rows = [(None, v, "posts", 0, i, None) for i, v in enumerate(posts)]
    feed = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())
    fields = rows_of(ps.json_to_map(feed), ["offset", "field", "value"])
    assert fields == sorted(
        [(0, "a", "2"), (0, "b", "x"), (0, "c", "2000.0"), (0, "d", None), (0, "e", '{"f":true}')], key=repr
    )
    prof = {r[0]: r[1:] for r in rows_of(ps.post_field_profile(feed))}
    assert prof["c"] == (1, 0, 0, 1, 0, 0, 0, 0)
    assert prof["a"] == (1, 0, 1, 0, 0, 0, 0, 0)
    assert prof["e.f"] == (1, 0, 0, 0, 1, 0, 0, 0)
    assert rows_of(ps.json_rejects(feed), ["offset", "reason"]) == [(2, "malformed_json"), (3, "malformed_json"), (4, "null_value")]


def test_document_table_reads_repeatedly(spark, tmp_path):
    table = DocumentTable.create(spark, str(tmp_path / "t"))
    table.write_load(spark.createDataFrame([("a", "{}")], "doc_id string, doc string"), 0)
    assert table.read().count() == 1 and table.read().count() == 1


def test_document_table_drop(spark, tmp_path):
    """Create, drop, drop again; a second create after a drop works."""
    path = str(tmp_path / "people")
    table = DocumentTable.create(spark, path, mapping={"name": "string", "age": "int"})
    assert table.drop() is True
    assert table.drop() is False
    assert DocumentTable.create(spark, path).drop() is True


def test_compaction_keeps_the_view_and_later_loads(spark, sf001, tmp_path):
    session.ensure_conf(spark)
    feed = landing.topic_table(spark, sf001, "post_feed")
    index = ps.open_index(spark, str(tmp_path / "idx"), landing.table(spark, sf001, "post_index"))
    index.write_load(ps.winners(ps.kept_posts(feed)), index.next_load())
    before = rows_of(index.read())
    base = index.compact()
    assert rows_of(index.read()) == before
    later = spark.createDataFrame([("new-id", "{}")], "doc_id string, doc string")
    index.write_load(later, index.next_load())
    after = dict(rows_of(index.read()))
    assert after["new-id"] == "{}" and len(after) == len(before) + 1
    assert index.loads()[-2] == base


def test_last_version_of_a_post_gives_the_hashtags(spark):
    session.ensure_conf(spark)
    post = '{"id_str":"%s","created_at":"2024-01-02T10:00:00Z","entities":{"hashtags":[%s]}}'
    posts = [post % ("1", '"Sun","old"'), post % ("1", '"sun","SUN","sea"'), post % ("2", '"sun",5'), post % ("3", ""), '{"id_str":"4"}', "{", None]
    rows = [(None, v, "posts", 0, i, None) for i, v in enumerate(posts)]
    feed = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_micros(F.col("offset")))
    assert rows_of(ps.trending_hashtags(feed), ["rank", "hashtag", "posts"]) == [(1, "sun", 2), (2, "sea", 1)]


def test_resumed_runs_skip_and_repeat_nothing(spark, tmp_path):
    """Partition 1 has no commit: the first run starts at its end, the second reads what landed in between."""
    session.ensure_conf(spark)
    root, out = str(tmp_path / "landing"), str(tmp_path / "out")
    value = '{"id_str":"%s","user":{"followers_count":2000}}'

    def land(positions):
        rows = [(None, value % f"{p}-{o}", ps.FEED_TOPIC, p, o, None) for p, o in positions]
        df = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())
        df.write.mode("append").parquet(landing.table_path(root, "post_feed"))

    commit = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string"
    commits = spark.createDataFrame([(ps.INDEXER_GROUP, ps.FEED_TOPIC, 0, 1, None, None)], commit)
    commits.withColumn("commit_time", F.lit("2099-01-01").cast("timestamp")).write.parquet(landing.table_path(root, "consumer_commits"))
    spark.createDataFrame([], "doc_id string, doc string").write.parquet(landing.table_path(root, "post_index"))

    def run():
        paths = ps.run_post_indexing_resume(spark, root, out)
        return {r[0] for r in rows_of(DocumentTable(spark, paths["index"]).read(), ["doc_id"])}

    land([(0, 0), (0, 1), (1, 0)])
    assert run() == {"0-1"}
    land([(1, 1), (0, 2)])
    assert run() == {"0-1", "0-2", "1-1"}
    assert run() == {"0-1", "0-2", "1-1"}
    last = spark.read.parquet(f"{out}/commits").where("records = 0 AND start_offset = committed_offset")
    assert last.count() == 3


def test_declared_fields_keep_their_json_type(spark, tmp_path):
    session.ensure_conf(spark)
    table = DocumentTable.create(spark, str(tmp_path / "t"), {"text": "string", "n": "bigint"})
    docs = [("a", '{"text":" x ","n":5}'), ("b", '{"text":5,"n":"5"}'), ("c", '{"n":5.0}'), ("d", "oops")]
    table.write_load(spark.createDataFrame(docs, "doc_id string, doc string"), 0)
    assert rows_of(table.read_mapped(), ["doc_id", "text", "n"]) == [("a", " x ", 5), ("b", None, None), ("c", None, None), ("d", None, None)]
    with pytest.raises(FileExistsError):
        DocumentTable.create(spark, table.path)
