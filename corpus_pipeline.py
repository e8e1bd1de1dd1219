"""Cleans a table of documents and turns it into token ids, stage by stage.

Each stage takes the documents that the one before has kept. The result of each is written to the shared
checkpoint folder and read again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe, decontamination, ngram_join, secrets, toxicity
from keyloom.llm.labelled import training_labels, without_copies
from keyloom.llm.steps import stored, table

#: Rows up to which a list of doc_ids is broadcast: 16 bytes each.
BROADCAST_ROWS = 2_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``ids``; those without a doc_id stay."""
    ids = stored(ids.select("doc_id").distinct(), "dropped")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity, as learnt from all labelled ones."""
    texts = docs.select("doc_id", "text")
    characters = toxicity.character_model(texts)
    labels = stored(without_copies(texts, training_labels(table(spark, sf_dir, "labels"), "toxic", F.lit(True))), "labels")
    scored = toxicity.score(texts, characters, toxicity.fit(texts, labels, characters))
    return without(docs, scored.where("score >= 0.7"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest doc_id of each group of near copies."""
    return without(docs, ngram_join.similar_documents(docs).where("doc_id <> component_id"))


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, decontamination.contained_items(docs, table(spark, sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    clean = secrets.redact(secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else clean.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of every document."""
    return bpe.encode(docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("test items", drop_test_items),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
