"""Document tables keep every writer's loads, also around a compaction."""

from __future__ import annotations

import pytest

from keyloom.sources import documents
from keyloom.sources.documents import DocumentTable


def test_writers_do_not_replace_each_other(spark, tmp_path):
    table = DocumentTable.create(spark, str(tmp_path / "table"))
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id string, doc string")
    read = lambda: {r.doc_id: r.doc for r in table.read().collect()}
    table.write_load(docs(("a", "0"), ("b", "0")), table.next_load())
    first = table.stream_load(str(tmp_path / "one"))
    table.write_load(docs(("b", "1")), first)
    assert table.stream_load(str(tmp_path / "one")) == first  # a restart goes on with its own numbers
    table.write_load(docs(("c", "2")), table.next_load())
    table.compact()
    table.write_load(docs(("d", "3")), first + 1)  # the stream's next batch after the compaction
    table.write_load(docs(("e", "4")), table.stream_load(str(tmp_path / "two")))  # a new checkpoint on an old table
    assert read() == {"a": "0", "b": "1", "c": "2", "d": "3", "e": "4"}
    table.compact()
    assert read() == {"a": "0", "b": "1", "c": "2", "d": "3", "e": "4"}


def test_drop_deletes_only_what_the_table_wrote(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([("a", "0"), ("b", "0")], "doc_id string, doc string")

    def filled(name):
        table = DocumentTable.create(spark, str(tmp_path / name))
        table.write_load(docs, table.next_load())
        table.write_load(docs, table.next_load())
        table.write_load(docs, 0)  # a batch that is run again
        table.compact()
        return table

    table, other = filled("one"), filled("two")
    kept = [tmp_path / "one" / "notes.txt", tmp_path / "one" / "load=0" / "notes.txt"]
    for file in kept:
        file.write_text("not the table's")
    # Nothing that isn't a table is touched: the parent folder, a load, a missing place.
    for place in (tmp_path, tmp_path / "one" / "load=0", tmp_path / "none"):
        assert DocumentTable(spark, str(place)).drop() is False
    assert table.read().count() == 2
    assert DocumentTable(spark, f"file:{tmp_path}/one/").drop() is True and table.drop() is False
    assert sorted(f for f in (tmp_path / "one").rglob("*") if f.is_file()) == sorted(kept)
    monkeypatch.setattr(documents, "_WRITTEN", {})  # as in another process
    with pytest.raises(PermissionError):
        other.drop()
    assert other.read().count() == 2
