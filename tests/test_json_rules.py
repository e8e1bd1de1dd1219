"""Rules for reading JSON records; the records are made up for the tests."""

from __future__ import annotations

import json
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from keyloom import session
from keyloom.functions import instants, tokens
from keyloom.functions import json as J


@pytest.mark.parametrize("text, kept", [
    ('{"a": 1}', True), (' \n{"a": 1} ', True), ("{}", True), ('{"a": "]"}', True), ('{"a": 1} junk', False), ('{"a": 1}]', False),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1},', False), ('{"a": 1', False), ('{"a": "x', False), ('{"a": [1', False), ("[1]", False), ("1", False), ("", False), (None, False),
])
def test_only_whole_objects(spark, text, kept):
    session.ensure_conf(spark)
    row = spark.createDataFrame([(text,)], "v string").select(J.parse_object(F.col("v")).isNotNull().alias("kept")).first()
    assert row.kept == kept


def test_amounts(spark):
    session.ensure_conf(spark)
    want = {'"7"': 7, '"7d"': 0, '"12345678901234567.9"': 12345678901234567, '"-3.9"': -3, '"1e3"': 1000, '"NaN"': 0, "408.89": 408, "true": 1, "null": 0, '" 5 "': 5, "[1]": 0}
    rows = spark.createDataFrame([(k, f'{{"amount": {k}}}') for k in want], "k string, v string")
    assert {r.k: r.n for r in rows.select("k", J.lenient_int(J.parse_object(F.col("v")), "$.amount").alias("n")).collect()} == want


def test_instant_without_line_end(spark):
    rows = spark.createDataFrame([("2026-03-04T10:11:12Z",), ("2026-03-04T10:11:12Z\n",)], "t string")
    assert [r.x is None for r in rows.select(instants.parse_iso_instant_millis(F.col("t")).alias("x")).collect()] == [False, True]


def test_long_line_without_words(spark):
    row = spark.createDataFrame([("hi " + "\u0436" * 100_000 + "x",)], "t string")
    began = time.time()
    assert row.select(tokens.word_tokens(F.col("t")).alias("w")).first().w == ["hi", "x"]
    assert time.time() - began < 10


def written_fields(text: str) -> dict:
    """The top-level fields of an object, cut out of its text with the standard library's scanner."""
    decoder, fields, at = json.JSONDecoder(), {}, text.index("{") + 1
    skip = re.compile(r"[\s,:]*")
    while text[at := skip.match(text, at).end()] != "}":
        name, at = decoder.raw_decode(text, at)
        at = skip.match(text, at).end()
        value, end = decoder.raw_decode(text, at)
        raw = re.sub(r'("(?:[^"\\]|\\.)*")|\s+', lambda m: m[1] or "", text[at:end])
        fields.pop(name, None)
        fields[name] = value if value is None or isinstance(value, str) else raw
        at = end
    return fields


def test_fields_keep_their_text(spark):
    session.ensure_conf(spark)
    draw = random.Random(2)
    scalars = ["1e3", "1.50", "-0.0E+5", "12345678901234567890.10", "20000000000000000000", "7", "true", "null", '"7"', '""', r'"\\"', r'"\\\"1 , 2"', r'"a\/\u00e9\n\\u0002"', '"{ 1.0 }"', '"é 😀"']

    def value(depth: int) -> str:
        kind = draw.random() if depth else 1
        gap = draw.choice(["", " ", "\n\t"])
        if kind < 0.3:
            return f"[{gap}" + f"{gap},".join(value(depth - 1) for _ in range(draw.randint(0, 3))) + f"{gap}]"
        if kind < 0.6:
            return "{" + f"{gap},".join(f'{gap}{draw.choice(scalars[8:])}{gap}:{value(depth - 1)}' for _ in range(draw.randint(0, 4))) + gap + "}"
        return draw.choice(scalars)

    texts = ["{" + ", ".join(f"{draw.choice(scalars[8:])} : {value(3)}" for _ in range(draw.randint(0, 6))) + " }" for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", J.fields_as_written(F.col("v")).alias("f")).collect()
    for row in rows:
        assert [(f.field, f.value) for f in row.f] == list(written_fields(row.v).items()), row.v


def test_kinds_of_numbers(spark):
    session.ensure_conf(spark)
    text = '{"a": 1234567890123456789.0, "b": 12345678901234567890, "c": 1e3, "d": -1, "e": {}, "f": [], "g": false, "h": null, "i": "1"}'
    row = spark.createDataFrame([(text,)], "v string").select(J.fields_as_written(F.col("v")).alias("f")).first()
    assert [f.kind for f in row.f] == ["number", "integer", "number", "integer", "object", "array", "boolean", "null", "string"]
