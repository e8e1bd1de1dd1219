"""Ranked text search over a stored index of postings.

The index is a table sorted by token: for each token and document, how often it occurs there and how long
the document is. A search reads only the row groups that can hold its tokens. Scores are BM25's: a rare token says more than a common one,
repeats count less and less, and long documents need more of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.tokens import text_tokens

#: How soon repeats stop counting, and how much a document's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Tokens up to which the scan is told which ones to look for.
PUSHED_TOKENS = 1_000


def write_search_index(documents: DataFrame, path: str) -> None:
    """Index ``documents`` (doc_id, text; each id once) in a new folder. Texts that are null or without a token aren't part of it."""
    tokens = documents.select("doc_id", text_tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    rows = tokens.select("doc_id", F.size("tokens").cast("long").alias("length"), F.explode("tokens").alias("token"))
    postings = rows.groupBy("token", "doc_id", "length").agg(F.count("*").alias("occurrences"))
    # By document within a token too, so that a token of every text is spread over tasks.
    postings.repartitionByRange("token", "doc_id").sortWithinPartitions("token", "doc_id").write.parquet(os.path.join(path, "postings"))
    totals = tokens.agg(F.count("*").alias("documents"), F.sum(F.size("tokens")).alias("tokens"))
    totals.write.parquet(os.path.join(path, "totals"))


def ranked_search(spark: SparkSession, path: str, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each query: query_id, rank from 1, doc_id, score, rounded to 6 decimals; ties by doc_id.

    ``queries`` has query_id and tokens (an array). A document matches if it holds any of them; repeated tokens count once.
    """
    asked = queries.select("query_id", F.explode(F.array_distinct("tokens")).alias("token"))
    tokens = [r.token for r in asked.select("token").distinct().limit(PUSHED_TOKENS + 1).collect()]
    postings = spark.read.parquet(os.path.join(path, "postings"))
    if len(tokens) <= PUSHED_TOKENS:
        postings = postings.where(F.col("token").isin(tokens))
    totals = spark.read.parquet(os.path.join(path, "totals")).first()
    n, mean = totals.documents, (totals.tokens or 0) / max(totals.documents, 1)
    holding = asked.join(postings.groupBy("token").agg(F.count("*").alias("holding")), "token")
    rarity = F.log(1 + (n - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    size = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + size)
    scored = holding.join(postings, "token").groupBy("query_id", "doc_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query_id", "rank", "doc_id", "score")
