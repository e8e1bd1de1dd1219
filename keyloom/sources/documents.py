"""Document tables: JSON documents addressed by id, stored as Parquet under one folder.

A document table is a folder of *loads*.  Each load is a sub-folder
``load=<n>`` of ``(doc_id, doc)`` rows with at most one row per id.  A reader
sees, per id, the document of the highest load, so an upsert writes a new load
and never rewrites or deletes earlier files.  Writing one load is idempotent:
re-running load ``n`` overwrites ``load=<n>`` only, which is what makes a
re-run micro-batch harmless.  Declared fields (a mapping) are stored beside the
loads and exposed as typed columns read from each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions import json as J

# Version of a document: the source position and time of the record that wrote it.
# A reader keeps, per id, the document with the greatest version; documents without
# a version (imported ones) lose to any versioned one; ties go to the later load.
VERSION_TYPE = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("version", VERSION_TYPE),
    ]
)
_MAPPING = "_mapping"
_COVERED = "_covered_by_"
# Load numbers that one writer may use: a stream numbers its batches within them.
WRITER_LOADS = 2**32


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


# What this process wrote, by table: the files of each folder. Only these are ever deleted.
_WRITTEN: dict[str, dict[str, list[str]]] = {}


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether a document table lies at ``path``: its field declaration is there."""
    return exists(spark, os.path.join(path, _MAPPING, "_SUCCESS"))


class DocumentTable:
    """A document table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    # Lifecycle -------------------------------------------------------------------
    @classmethod
    def create(
        cls, spark: SparkSession, path: str, mapping: dict[str, str] | None = None, if_not_exists: bool = False
    ) -> DocumentTable:
        """Create the table; an existing table is an error unless ``if_not_exists``."""
        if exists(spark, path):
            if if_not_exists:
                return cls(spark, path)
            raise FileExistsError(f"document table already exists: {path}")
        fields = sorted((mapping or {}).items())
        rows = spark.createDataFrame(fields, "field string, type string")
        table = cls(spark, path)
        _WRITTEN[table._name()] = {}
        table._write(rows.coalesce(1), _MAPPING, "errorifexists")
        return table

    def _name(self) -> str:
        """The table's location in one spelling, whatever path names it."""
        fs, p = _fs_path(self.spark, self.path)
        return fs.makeQualified(p).toString()

    def _write(self, rows: DataFrame, folder: str, mode: str = "overwrite") -> None:
        """Write ``rows`` to a folder of the table, and note the files if this process created the table."""
        path = os.path.join(self.path, folder)
        rows.write.mode(mode).parquet(path)
        written = _WRITTEN.get(self._name())
        if written is not None:
            fs, p = _fs_path(self.spark, path)
            written[folder] = [s.getPath().getName() for s in fs.listStatus(p)]

    def drop(self) -> bool:
        """Delete the table and report whether there was one.

        Where no document table lies, nothing happens. Only the files that this process
        wrote are deleted, then the folders that are empty: anything else in the table's folder stays.
        A table that another process created raises ``PermissionError`` and stays whole.
        """
        if not is_table(self.spark, self.path):
            return False
        name = self._name()
        if name not in _WRITTEN:
            raise PermissionError(f"not created by this process, not deleted: {self.path}")
        fs, root = _fs_path(self.spark, self.path)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        # The declaration goes first: from then on nobody takes what is left for a table.
        for folder, files in sorted(_WRITTEN.pop(name).items(), key=lambda f: f[0] != _MAPPING):
            place = path(root, folder)
            for file in files:
                fs.delete(path(place, file), False)
            if fs.exists(place) and not fs.listStatus(place):
                fs.delete(place, False)
        if not fs.listStatus(root):
            fs.delete(root, False)
        return True

    def mapping(self) -> dict[str, str]:
        rows = self.spark.read.parquet(os.path.join(self.path, _MAPPING)).collect()
        return {r["field"]: r["type"] for r in rows}

    # Writes ------------------------------------------------------------------------
    def loads(self, committed_only: bool = True) -> list[int]:
        """Load numbers present; by default only loads whose write has committed.

        A load commits when its ``_SUCCESS`` marker is written, after all of its
        files, so a reader never lists a load that a concurrent writer is filling.
        """
        fs, p = _fs_path(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if not name.startswith("load="):
                continue
            if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _covered(self, loads: list[int]) -> set[int]:
        """The loads whose documents the latest snapshot (written by ``compact``) among these holds."""
        fs, _ = _fs_path(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        for n in reversed(loads):
            listed = os.path.join(self.path, f"{_COVERED}{n}")
            if fs.exists(jvm.org.apache.hadoop.fs.Path(listed, "_SUCCESS")):
                return {r["load"] for r in self.spark.read.parquet(listed).collect()}
        return set()

    def compact(self) -> int:
        """Write the current documents as a new full snapshot load and return its number.

        The snapshot lists the loads that it covers.  Readers use it with all other loads, so a
        read scans only what was written since, whoever wrote it.  Earlier loads stay
        on disk untouched.
        """
        covered = self.loads()
        current = self.read_versions(covered)
        target = self.next_load()
        self.write_load(current, target)
        rows = self.spark.createDataFrame([(n,) for n in covered], "load long")
        self._write(rows.coalesce(1), f"{_COVERED}{target}", "errorifexists")
        return target

    def next_load(self) -> int:
        """Reserve the number of a new load, above all in use, for one writer.

        The numbers up to the next multiple of ``WRITER_LOADS`` are the writer's own: a
        stream can number its batches from here while others load the same table.
        """
        loads = self.loads(committed_only=False)
        number = (loads[-1] // WRITER_LOADS + 1) * WRITER_LOADS if loads else 0
        fs, p = _fs_path(self.spark, os.path.join(self.path, f"load={number}"))
        fs.mkdirs(p)
        _WRITTEN.get(self._name(), {}).setdefault(f"load={number}", [])
        return number

    def stream_load(self, checkpoint: str) -> int:
        """The first load of the stream with this checkpoint folder: reserved when it first starts, kept beside its progress."""
        kept = os.path.join(checkpoint, "first_load")
        fs, p = _fs_path(self.spark, os.path.join(kept, "_SUCCESS"))
        if not fs.exists(p):
            self.spark.createDataFrame([(self.next_load(),)], "load long").coalesce(1).write.mode("overwrite").parquet(kept)
        return self.spark.read.parquet(kept).first()["load"]

    def write_load(self, docs: DataFrame, load: int) -> None:
        """Write (or rewrite) load ``load`` with ``docs`` (doc_id, doc, optional version; one row per id)."""
        version = F.col("version") if "version" in docs.columns else F.lit(None)
        rows = docs.select("doc_id", "doc", version.cast(VERSION_TYPE).alias("version"))
        self._write(rows, f"load={load}")

    def upsert(self, docs: DataFrame, load: int | None = None) -> DataFrame:
        """Write documents by id; per id the greatest ``version`` wins and replaces the whole document.

        ``docs`` has doc_id, doc and version (see ``VERSION_TYPE``).  Returns the
        written ids (one row per id).
        """
        winners = docs.groupBy("doc_id").agg(F.max_by(F.struct("doc", "version"), F.col("version")).alias("w"))
        target = self.next_load() if load is None else load
        self.write_load(winners.select("doc_id", "w.doc", "w.version"), target)
        return self.spark.read.parquet(os.path.join(self.path, f"load={target}")).select("doc_id")

    def append(self, docs: DataFrame, load: int | None = None) -> None:
        """Append documents whose ids are unique per source position (retries add nothing)."""
        winners = docs.groupBy("doc_id").agg(F.first("doc").alias("doc"))
        self.write_load(winners, self.next_load() if load is None else load)

    # Reads ---------------------------------------------------------------------------
    def read_versions(self, loads: list[int] | None = None) -> DataFrame:
        """Current documents with their versions (doc_id, doc, version), from these loads (default: all committed)."""
        loads = self.loads() if loads is None else loads
        covered = self._covered(loads)
        loads = [n for n in loads if n not in covered]
        if not loads:
            return self.spark.createDataFrame([], DOC_SCHEMA)
        all_loads = (
            self.spark.read.schema(T.StructType([*DOC_SCHEMA.fields, T.StructField("load", T.LongType())]))
            .option("basePath", self.path)
            .parquet(*[os.path.join(self.path, f"load={n}") for n in loads])
        )
        best = all_loads.groupBy("doc_id").agg(
            F.max_by(F.struct("doc", "version"), F.struct("version", "load")).alias("w")
        )
        return best.select("doc_id", "w.doc", "w.version")

    def read(self) -> DataFrame:
        """The current documents: per id, the document with the greatest (version, load).

        Reads the committed loads, from the latest snapshot on, listed when ``read``
        is called.
        """
        return self.read_versions().select("doc_id", "doc")

    def read_mapped(self) -> DataFrame:
        """Current documents plus one typed column per declared field; null where the field has another JSON type."""
        docs = self.read().select("doc_id", "doc", J.parse_object(F.col("doc")).alias("_v"))
        typed = {"string": J.text_or_null, "bigint": J.int64_or_null}
        cols = [
            (typed[kind](F.col("_v"), f"$.{name}") if kind in typed else F.try_variant_get("_v", f"$.{name}", kind)).alias(name)
            for name, kind in self.mapping().items()
        ]
        return docs.select("doc_id", "doc", *cols)
