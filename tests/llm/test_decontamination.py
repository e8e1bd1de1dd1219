"""Test items inside documents against a search for their exact words."""

from __future__ import annotations

import random
import re

from keyloom.llm import decontamination


def test_items_of_any_length_equal_a_plain_search(spark):
    draw = random.Random(9)
    text = lambda n: " ".join(draw.choice(["sun", "Moon", "tide", "été", "7"]) for _ in range(n))
    documents = [(i, text(draw.randint(0, 60))) for i in range(80)] + [(100, None), (101, ""), (102, "one, two; THREE!")]
    items = [(i, text(i % 7)) for i in range(40)] + [(50, "Two three"), (51, None), (52, "?!"), (53, "three"), (53, "three")]
    words = lambda t: re.findall(r"\w+", (t or "").lower())

    def share(item: list[str], document: list[str]) -> float:
        width = min(len(item), 5)
        runs = lambda w: {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}
        return len(runs(item) & runs(document)) / len(runs(item)) if item else 0

    expected = {(d, i) for d, text in documents for i, item in items if share(words(item), words(text)) >= 0.8}
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string").selectExpr("*", "1 AS words", "2 AS found")
    got = decontamination.contained_items(frame(documents, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
