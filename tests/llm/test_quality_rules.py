"""Statistics of texts against plain Python counts, and learnt rules on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from keyloom.llm import quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab é\n\t|# 😀 ") for _ in range(draw.randint(0, 200))) for _ in range(200)]
    texts += [None, "", " \n ", "a", "a a", "a a a", "a a a a", "a b c a b c", "a\n\na\r\na\n a", "x y " * 30_000]
    rows = spark.createDataFrame([*enumerate(texts), (None, "a null id")], "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS lines", "3 AS n_words")
    got = {r.doc_id: r for r in quality_rules.measure(rows).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == counts(text), text
    assert len(got) == len(texts) + 1 and got[None].n_words == 3
    assert quality_rules.measure(rows.limit(0)).count() == 0


def test_learnt_rules_tell_held_out_texts_apart(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice(["river", "stone", "walks", "over", "green"]) for _ in range(n))
    kinds = [lambda: prose(80), lambda: prose(80) + " $5", lambda: prose(60).upper(), lambda: " | ".join(prose(60).split())]
    texts = spark.createDataFrame([(i, kinds[i % 4]()) for i in range(800)], "doc_id long, text string")
    measured = quality_rules.measure(texts)
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)], "doc_id long, label int")
    rules = quality_rules.learn(measured, labels)
    assert 2 <= len(rules) <= 4
    poor = {r.doc_id for r in measured.where(quality_rules.first_rule(rules).isNotNull()).collect()}
    assert poor == {i for i in range(800) if i % 4 >= 2}
    for few in (labels.limit(0), labels.where("label = 1"), labels.where("label = 0 AND doc_id < 4")):
        assert quality_rules.learn(measured, few) == []
    assert measured.where(quality_rules.first_rule([]).isNotNull()).count() == 0
