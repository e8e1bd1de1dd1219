"""Ranked search against scores computed one by one, and the repair of an index."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from row_checks import assert_same_rows

from keyloom import session
from keyloom.operators import search
from keyloom.plans import posts, posts_sql
from keyloom.sources import landing
from keyloom.sources.documents import DocumentTable


@pytest.mark.parametrize(
    "job,reference", [(posts.query_ranked_search, posts_sql.RANKED_SEARCH), (posts.query_index_repair, posts_sql.INDEX_REPAIR)]
)
def test_jobs_equal_reference_sql(spark, sf001, duck, job, reference):
    assert_same_rows(job(spark, sf001), duck(reference, sf001))


def test_scores(spark, tmp_path, monkeypatch):
    texts = {f"d{i}": " ".join(["solar kite"] * (i % 4) + ["Harbour"] * (i % 3) + ["und"] * i) for i in range(40)}
    texts |= {"é": "SOLAR, solar!", "none": None, "empty": "", "marks": "?! -"}
    queries = {1: ["solar", "kite", "solar"], 2: ["harbour"], 3: ["unheard"], 4: ["und"]}
    tokens = {d: re.findall(r"\w+", t.lower()) for d, t in texts.items() if t and re.search(r"\w", t)}
    mean = sum(map(len, tokens.values())) / len(tokens)
    expected = []
    for query, words in queries.items():
        scores = Counter()
        for word in set(words):
            holding = [d for d, t in tokens.items() if word in t]
            for d in holding:
                f, length = tokens[d].count(word), len(tokens[d])
                scores[d] += math.log(1 + (len(tokens) - len(holding) + 0.5) / (len(holding) + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
        best = sorted((-round(s, 6), d) for d, s in scores.items())[:5]
        expected += [(query, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    path = str(tmp_path / "index")
    search.write_search_index(spark.createDataFrame([*texts.items()], "doc_id string, text string"), path)
    asked = spark.createDataFrame([*queries.items()], "query_id long, tokens array<string>")
    for pushed in (1_000, 1):
        monkeypatch.setattr(search, "PUSHED_TOKENS", pushed)
        assert sorted(map(tuple, search.ranked_search(spark, path, asked, 5).collect())) == expected
    search.write_search_index(spark.createDataFrame([], "doc_id string, text string"), f"{path}-empty")
    assert search.ranked_search(spark, f"{path}-empty", asked).count() == 0


def test_a_repaired_index_is_whole(spark, sf001, tmp_path):
    session.ensure_conf(spark)
    feed = landing.topic_table(spark, sf001, posts.FEED)
    resumed = posts.run_post_indexing_resume(spark, sf001, str(tmp_path / "resumed"))
    index = DocumentTable(spark, resumed["index"])
    assert posts.index_repair(feed, index, str(tmp_path / "first")).count() > 0
    rows = lambda df: sorted(map(tuple, df.select("doc_id", "doc").collect()))
    assert rows(index.read()) == rows(posts.post_indexing(spark, sf001, str(tmp_path / "whole")))
    assert posts.index_repair(feed, index, os.path.join(tmp_path, "second")).count() == 0
