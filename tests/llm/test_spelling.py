"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyloom.llm import spelling


def apart(a: str, b: str) -> bool:
    """One code point inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 5 * counts[w] else None for w, v in best.items()}
    out = set()
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, n, form[w], counts.get(form[w]), len(near[w]), root))
    return out


@pytest.mark.parametrize("block", [8, 8192])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    # Few letters, so that many words are anagrams; a long chain of forms; very long words; letters beyond Latin.
    draw = random.Random(5)
    found = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(500)}
    counts = {w: draw.choice([1, 2, 5, 5, 30, 200]) for w in found}
    counts |= {"chain" + "x" * i: 6**i for i in range(12)} | {"long" * 5000: 10, "long" * 5000 + "s": 99, "слово": 1, "слова": 7, "😀a": 1, "😀b": 5}
    rows = spark.createDataFrame([*counts.items(), (None, 4), ("", 3)], "word string, n long").withColumn("size", F.lit("a column of the caller"))
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    got = spelling.variants(rows.repartition(3))
    assert set(map(tuple, got.collect())) == expected(counts) and got.count() == len(counts)
    assert spelling.variants(rows.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Été ÉTÉ x2Y-étés",), (None,), ("",)], "text string")
    got = [r[0] for r in texts.select(spelling.words(F.col("text"))).collect()]
    assert got == [["Été", "ÉtÉ", "x", "y", "étés"], None, []]
    found = spark.createDataFrame([("often",)] * 5 + [("seldom",)] * 4 + [("usually",)] * 6 + [(None,)] * 9, "word string")
    assert spelling.frequent_words(found).collect() == [("usually", 6)]
