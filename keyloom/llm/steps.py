"""Reading tables, passing rows to Python, and storing the result of a step where every executor can read it again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom import session

#: Bytes of rows that an executor hands to a Python worker at once. Spark's own limits are 10,000 rows and 64 MB.
BATCH_BYTES = 2**20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``, which may be any path that Spark reads."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with batches of about BATCH_BYTES, or one row if it is longer.

    Executors copy each batch several times outside and inside their heap and keep much of that memory, so large ones can cost them
    a gigabyte. The limit is a setting of the session and stays in force there.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: later steps don't compute it again,
    and a lost executor costs no more than its own tasks."""
    spark = df.sparkSession
    path = session.run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
