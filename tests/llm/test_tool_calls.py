"""The order of tool calls against a plain topological sort, and arguments that are hardly JSON. All calls are made up for the test."""

from __future__ import annotations

import json
import random

from keyloom.llm import tool_calls


def expected(needs: dict[str, list[str]]) -> dict[str, int]:
    steps: dict[str, int] = {}
    while ready := {c: max((steps[n] + 1 for n in ns), default=0) for c, ns in needs.items() if c not in steps and all(n in steps for n in ns)}:
        steps |= ready
    return steps


def test_steps_equal_a_topological_sort(spark):
    draw = random.Random(11)
    graphs = [{str(i): [str(i - 1)] if i else [] for i in range(150)}, {str(i): [str((i + 1) % 5)] for i in range(5)}, {"a": ["a"], "b": ["gone"], "c": ["b", "a"], "d": []}]
    for _ in range(25):  # mostly single needs; now and then one on a later call, which may close a circle, or on none there is
        n = draw.randint(1, 40)
        graphs.append({str(i): [str(draw.randrange(i) if draw.random() < 0.98 else draw.randint(0, n)) for _ in range(draw.choice([0, 1, 1, 1, 2, 3]))] if i else [] for i in range(n)})
    rows = [(k, call, needs or None) for k, graph in enumerate(graphs) for call, needs in graph.items()]
    got = tool_calls.steps_of(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    assert len(got) == len({(r.conv_id, r.call_id) for r in got})
    for k, graph in enumerate(graphs):
        assert {r.call_id: r.step for r in got if r.conv_id == k} == expected(graph), graph


def test_odd_arguments_are_faults(spark):
    schema = {"type": "object", "properties": {"n": {"type": "integer"}, "one": {"enum": [1]}}}
    texts = ['{"n": 1.0}', '{"one": true}', r'{"q": "\ud83d"}', "[" * 100_000, '{"n": NaN}', '{"n": Infinity}', '{"q": "' + "long " * 100_000 + '"}']
    calls = [(1, str(i), i, "find", text, None, 0) for i, text in enumerate(texts)]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>, step int")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    got = {int(r.call_id): r for r in tool_calls.link_calls(calls, results, {"find": schema}).collect()}
    assert [got[i].valid for i in range(len(texts))] == [True, False, False, False, False, False, True]
    for i, row in got.items():
        json.loads(row.json, parse_constant=lambda name: 1 / 0)
        assert (json.loads(row.json)["arguments"] == texts[i]) == (i in (2, 3, 4, 5))
