"""Rows on their way to Python workers; the texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from keyloom.llm import text_arrays as ta
from keyloom.llm.steps import BATCH_BYTES, map_batches


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(0, 400, 1, 1).selectExpr("id", "repeat('word ', if(id = 7, 600000, 4000)) AS text")

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    got = texts.transform(map_batches, run, "n long, size long").collect()
    assert sum(r.n for r in got) == 400
    assert sum(r.size for r in got) >= 399 * 20_000 + 3_000_000
    assert sorted(r.size for r in got)[-2] <= 1.1 * BATCH_BYTES


def test_joined_batches_keep_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"text": [f"{i}-{k}" for k in range(i % 4)]}, pa.schema([("text", pa.string())])) for i in range(50)]
    got = list(ta.joined(iter(batches), most_rows=20))
    assert [t for b in got for t in b.column("text").to_pylist()] == [t for b in batches for t in b.column("text").to_pylist()]
    assert all(20 <= b.num_rows < 24 for b in got[:-1])
    assert list(ta.joined(iter([]))) == []
