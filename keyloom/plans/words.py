"""Word jobs over the ``text_lines`` topic: word count, tokens, top words and sketches.

Tokens follow ``functions.tokens.word_tokens``.  A null line is a reject.  Lines
are deduplicated by position once, on a narrow projection (position and text);
everything after that is an ``explode`` and a partially aggregated ``groupBy``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom import session
from keyloom.functions.tokens import word_tokens
from keyloom.sources import landing
from keyloom.sources.topics import POSITION

TOPIC_TABLE = "text_lines"


def lines(df: DataFrame) -> DataFrame:
    """Non-null lines, one row per position: topic, partition, offset, value."""
    return df.where(F.col("value").isNotNull()).select(*POSITION, "value").distinct()


def line_rejects(df: DataFrame) -> DataFrame:
    """Null lines, one row per position, with reason ``null_value``."""
    rows = df.where(F.col("value").isNull()).select(*POSITION, "key", "value").distinct()
    return rows.withColumn("reason", F.lit("null_value"))


def line_tokens(df: DataFrame) -> DataFrame:
    """One row per token: partition, offset, position in the line, word."""
    rows = lines(df).select("partition", "offset", F.posexplode(word_tokens(F.col("value"))).alias("position", "word"))
    return rows.select("partition", "offset", F.col("position").cast("int"), "word")


def tokens(df: DataFrame) -> DataFrame:
    """One row per token occurrence (column ``word``)."""
    return lines(df).select(F.explode(word_tokens(F.col("value"))).alias("word"))


def word_count(df: DataFrame) -> DataFrame:
    """(word, count) over every token of every line, the empty token included."""
    return tokens(df).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words: rank, word, count (ties by word, code-point order).

    The ranking is a top-k: each task keeps its best ``n`` before the single
    ordering step.
    """
    counts = word_count(df)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def distinct_word_estimate(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words.

    ``rsd`` 0.01 is a standard error of 1%, so 95% of estimates fall within 2%.

    Counting distinct values is not changed by repeated rows, so lines are not
    deduplicated here; the sketch is order- and partition-independent.
    """
    words = df.where(F.col("value").isNotNull()).select(F.explode(word_tokens(F.col("value"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words_estimate(df: DataFrame, support: float = 0.001) -> DataFrame:
    """Words with at least ``support`` of all tokens, with their counts.

    Counts come from the partially aggregated word count, which is exact and keeps
    per-task memory bounded (the aggregation spills); the reported counts
    therefore lie within any error allowance.  N is the total of those counts.
    """
    counts = word_count(df)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(support)).select(
        "word", F.col("count").alias("count_estimate")
    )


def run_word_count(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Word count job: read ``text_lines``, quarantine null lines, write (word, count)."""
    src = landing.topic_table(spark, input_dir, TOPIC_TABLE)
    out = {n: os.path.join(output_dir, n) for n in ("word_counts", "rejects")}
    word_count(src).repartition("word").write.mode("overwrite").parquet(out["word_counts"])
    line_rejects(src).write.mode("overwrite").parquet(out["rejects"])
    return out


def _src(spark: SparkSession, root: str) -> DataFrame:
    return landing.topic_table(spark, root, TOPIC_TABLE)


def query_word_count(spark: SparkSession, root: str) -> DataFrame:
    out = run_word_count(spark, root, session.run_dir(spark, "word_count"))
    return spark.read.parquet(out["word_counts"])


def query_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    return line_tokens(_src(spark, root))


def query_top_words(spark: SparkSession, root: str) -> DataFrame:
    return top_words(_src(spark, root))


def query_distinct_word_estimate(spark: SparkSession, root: str) -> DataFrame:
    return distinct_word_estimate(_src(spark, root))


def query_frequent_words_estimate(spark: SparkSession, root: str) -> DataFrame:
    return frequent_words_estimate(_src(spark, root))
