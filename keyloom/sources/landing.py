"""A landing folder: one Parquet table per landed topic or reference table.

Jobs take the folder as an argument.  Topic tables are named after their topics
(``bank_transactions`` holds topic ``bank-tx``); ``TOPIC_TABLES`` maps the names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.topics import read_topic

# Topic name -> table name in the landing folder.
TOPIC_TABLES = {
    "bank-tx": "bank_transactions",
    "color-votes": "color_votes",
    "text-input": "text_lines",
    "user-profiles": "user_profiles",
    "user-purchases": "user_purchases",
    "feed-posts": "post_feed",
}
TOPIC_TABLE_NAMES = list(TOPIC_TABLES.values())


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def topic_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed topic table with the envelope schema."""
    return read_topic(spark, table_path(root, name))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any table of the landing folder with its stored schema."""
    return spark.read.parquet(table_path(root, name))
