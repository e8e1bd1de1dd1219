"""The corpus operators on small tables made up for the tests: against brute force, and with odd rows.

Odd rows are null, empty and repeated texts, repeated ids, and columns whose names an operator uses itself.
"""

from __future__ import annotations

import hashlib
import json
import random
import re

import numpy as np
import pytest

from keyloom.llm import decontamination, fingerprints, language_model, ngram_join, quality, repeated_passages, secrets, tool_calls, toxicity
from keyloom.llm.components import components

COLUMNS = "doc_id long, text string, score string, member string"


def words(seed: int, n: int, kinds: int = 5_000) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(kinds)}" for _ in range(n))


def edited(text: str, *places: int) -> str:
    parts = text.split()
    for p in places:
        parts[p] = f"new{p}"
    return " ".join(parts)


@pytest.fixture(scope="module")
def documents(spark):
    long, short = words(1, 400), words(2, 14)
    rows = [
        (1, long), (2, edited(long, 5, 90, 200)), (3, long.upper()), (4, words(3, 300) + " " + words(9, 60)), (5, words(4, 200) + " " + words(9, 60)),
        (6, short), (7, edited(short, 0)), (8, "two words"), (9, "Two  words"), (10, None), (11, ""), (12, " \n\t"), (13, "é" * 4_000), (14, words(5, 30_000)), (10, None),
    ]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_similar_documents_equal_brute_force(documents, nothing):
    rows = documents.collect()
    sets = {}
    for r in rows:
        w = re.findall(r"[^ \t-\r]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    got = ngram_join.similar_documents(documents).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), lowest[i]) for i, s in sets.items()}
    assert ngram_join.similar_documents(nothing).count() == 0


def test_large_sets_have_few_signatures_and_similar_ones_share_some():
    chosen, bands = np.random.default_rng(1), ngram_join.size_bands(80)
    for size in (45, 60, 130, 270, 520, 3_000):
        same, more = round(size / 1.125), size - round(size / 1.125)  # 80 % of all elements are in both
        pairs = []
        for _ in range(60):
            elements = chosen.integers(0, 2**63, same + 2 * more).astype(np.uint64)
            pairs += [np.sort(elements[: same + more]), np.sort(np.concatenate([elements[:same], elements[same + more :]]))]
        offsets = np.arange(len(pairs) + 1) * (same + more)
        found, owners = ngram_join.signatures(np.concatenate(pairs), offsets, np.diff(offsets), bands, 80, 0)
        assert all(np.isin(found[owners == i], found[owners == i + 1]).any() for i in range(0, len(pairs), 2))
        assert size < 200 or np.bincount(owners).max() <= 100


def test_variants_of_one_text_equal_brute_force(spark):
    # Each changes some words of one text, so that about as many pairs link as don't.
    text, chosen = words(50, 150), random.Random(3)
    texts = [edited(text, *chosen.sample(range(150), chosen.randrange(1, 7))) for _ in range(70)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    lowest = list(range(len(sets)))
    for _ in range(6):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    assert len(set(lowest)) > 5
    got = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(lowest))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_test_items_inside_long_texts(spark, documents, nothing):
    text = documents.where("doc_id = 14").first().text.split()
    items = [(1, " ".join(text[9_000:9_020])), (2, words(77, 30)), (3, " ".join(text[:3])), (4, None), (5, words(9, 60).upper() + "!")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents, items).collect()}
    assert found == {(14, 1), (14, 3), (4, 5), (5, 5)}
    assert decontamination.contained_items(nothing, items).count() == decontamination.contained_items(documents, items.limit(0)).count() == 0


def test_secrets_and_redaction(spark, nothing):
    # Invented credentials.
    key, run = "AKIA" + "Q7" * 8, "0123456789abcdef"
    texts = [f"é token = 'abcdefghijkl' {key} {run}", "token: short", "password=" + run, None, "", f"{key}{key}", "no secret"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert got == {0: [("assign", "token = 'abcdefghijkl"), ("access", key), ("hex", run)], 1: [], 2: [("assign", "password=" + run), ("hex", run)], 3: [], 4: [], 5: [("access", key + key)], 6: []}
    clean = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert clean[0] == "é [secret]' [secret] [secret]" and clean[2] == "[secret]" and clean[3] is None and clean[6] == texts[6]
    assert secrets.find_secrets(nothing).count() == 0


def test_fingerprints(documents, nothing):
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()))
    got = sorted(fingerprints.compare_edited(documents).collect(), key=lambda r: (r.doc_id, r.n_chars))
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for n, (r, (_, text)) in enumerate(zip(got, rows)):
        cut, following = len(text) // 4, rows[(n + 1) % len(rows)][1]
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest()
    assert got[3].near_edited > 0.6 and got[3].near_next < 0.4
    assert fingerprints.compare_edited(nothing).count() == 0


def test_repeated_passages(documents, nothing):
    found = repeated_passages.repeated_passages(documents)
    kept = {r.doc_id: r for r in found.collect()}
    assert {2, 5} <= kept.keys() and not {1, 4, 6, 8, 10, 14} & kept.keys()
    clean = {r.doc_id: r.text for r in repeated_passages.without_repeats(documents, found).collect()}
    text = documents.where("doc_id = 5").first().text
    assert clean[5] == text[: kept[5].start] + text[kept[5].end :] and clean[4] == documents.where("doc_id = 4").first().text
    assert repeated_passages.repeated_passages(nothing).count() == 0


def test_log_probabilities(documents, nothing):
    scored = language_model.score(documents, language_model.count(documents)).collect()
    assert len(scored) == documents.count() and all(r.score < 0 and r.n_known == r.n_tokens for r in scored)
    unknown = language_model.score(documents, language_model.count(nothing)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and np.isfinite(r.score) for r in unknown)


def test_neighbours_change_no_score(spark):
    corpus = spark.createDataFrame([(i, words(i % 9, 40)) for i in range(60)], "doc_id long, text string")
    counts = language_model.count(corpus).cache()
    asked = [(i, words(i % 9, n)) for i, n in enumerate([40, 4, 1, 40, 3, 2, 7] * 9)] + [(99, ""), (100, None)]
    runs = []
    for order in (asked, asked[::-1], sorted(asked, key=lambda r: len(r[1] or ""))):
        scored = language_model.score(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), counts).collect()
        runs.append({r.doc_id: r.score for r in scored})
    alone = {i: language_model.score(spark.createDataFrame([(i, t)], "doc_id long, text string"), counts).first().score for i, t in asked[:4]}
    assert runs[1] == pytest.approx(runs[0]) and runs[2] == pytest.approx(runs[0])
    assert alone == pytest.approx({i: runs[0][i] for i in alone})


def test_model_keeps_every_count(spark, documents):
    counts = language_model.count(documents).cache()
    kept = {r.ngram: r.level for r in language_model.leveled(counts).collect()}
    assert counts.where("ngram % 2 <> 0 AND n = 1").count() > 20_000
    levels = language_model.build(counts).levels(np.array(list(kept), np.int64).view(np.uint64))
    assert (levels >= list(kept.values())).all() and (levels == list(kept.values())).mean() > 0.95


def test_model_beyond_a_broadcast(spark, documents):
    counts = language_model.count(documents).cache()
    by_filter, by_join = ({(r.doc_id, r.n_tokens): r for r in language_model.score(documents, counts, most).collect()} for most in (2**28, 1_000))
    assert language_model.build(counts, 1_000).filled is None and by_filter.keys() == by_join.keys()
    for key, r in by_join.items():
        assert r.n_known == by_filter[key].n_known and r.base_score == pytest.approx(by_filter[key].base_score)
        assert r.score == pytest.approx(by_filter[key].score, rel=0.05)


def test_restored_words_and_scores(spark, documents, nothing):
    plain = "you complete idiot and moron what a stupid thing to say about the weather"
    corpus = spark.createDataFrame([(i, f"{plain if i % 2 else 'a nice day for a walk'} {words(i, 30)}") for i in range(80)], "doc_id long, text string")
    characters = toxicity.character_model(corpus)
    assert [toxicity.restore(x, characters) for x in ("1d10t", "m-o-r-o-n", "stuuuupid")] == ["idiot", "moron", "stupid"]
    model = toxicity.fit(corpus, corpus.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS label"), characters)
    scores = [r.score for r in toxicity.score(spark.createDataFrame([(1, "an 1d10t"), (2, "a nice walk")], "doc_id long, text string"), characters, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > scores[1]
    assert toxicity.score(documents, characters, model).count() == documents.count() and toxicity.score(nothing, characters, model).count() == 0
    # Disguised insults made up for the test: letters set apart across words, and look-alikes only at a word's end.
    disguised = [(1, " ".join("whatastupidthingtosayyouidiot")), (2, "an idi07"), (3, " ".join("aniceday" * 5))]
    scores = [r.score for r in toxicity.score(spark.createDataFrame(disguised, "doc_id long, text string"), characters, model).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.7 > scores[2]


def test_quality(spark, documents, nothing):
    texts = [(i, words(i, 60) if i % 3 else "BUY!! NOW!! " * (5 + i)) for i in range(120)]
    described = quality.describe(spark.createDataFrame(texts, "doc_id long, text string"))
    labels = described.where("doc_id < 90").selectExpr("doc_id", "cast(doc_id % 3 > 0 AS int) AS label")
    model = quality.fit(described, labels)
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in quality.score(described, model).collect())
    assert quality.score(quality.describe(documents), model).count() == documents.count()
    assert quality.score(quality.describe(nothing), quality.fit(quality.describe(nothing), labels)).count() == 0


def test_tool_calls(spark):
    # Invented calls: a chain, a circle, a missing need, broken and null arguments, repeated rows.
    calls = [(1, "a", 1, "find", '{"q": "x", "n": 1}', None), (1, "b", 3, "find", '{"n": "1"}', ["a"]), (1, "c", 5, "find", "{", ["a", "b"]), (1, "a", 1, "find", '{"q": "x", "n": 1}', None),
             (2, "a", 1, "other", None, ["b"]), (2, "b", 1, "find", '{"q": "é"}', ["a"]), (3, "a", 1, "find", '{"q": "x"}', ["z"]), (None, "a", 1, "find", "{}", None)]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 0, "early"), (1, "a", 2, "found"), (1, "a", 4, "again"), (9, "a", 1, "no call")], "conv_id long, call_id string, turn long, content string")
    schema = {"type": "object", "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(calls, results, {"find": schema}).collect()}
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): None, (2, "b"): None, (3, "a"): None}
    assert got[1, "a"].json == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"find","result":"found"}' and got[1, "a"].valid
    assert set(got[1, "b"].faults) == {"q: missing", "n: not of type integer"} and not got[1, "c"].valid and not got[2, "a"].valid
    assert json.loads(got[2, "b"].json)["arguments"] == {"q": "é"} and got[2, "b"].valid
    assert tool_calls.link_calls(calls.limit(0), results, {}).count() == 0
