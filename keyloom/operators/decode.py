"""Decoders that turn JSON topic values into typed tables plus a quarantine.

Every decoder classifies each record once and returns one DataFrame with a
``reason`` column: null for accepted rows, else the first rule the record breaks.
``accepted`` and ``rejected`` split it.  Values are parsed once into a VARIANT
column that the field extractions share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions import json as J
from keyloom.functions.instants import parse_iso_instant_millis

# The typed transaction record the balance job reads from each accepted value.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),  # JSON text, else null; not used for grouping
        T.StructField("amount", T.LongType()),  # lenient integer (see functions.json.lenient_int)
        T.StructField("time", T.TimestampType()),  # ISO-8601 UTC instant, cut to milliseconds
    ]
)


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNotNull())


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, name in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def classify_transactions(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode bank transaction records.

    Output columns: ``keep`` (default topic, partition, offset, key), ``value``,
    then the fields of ``TRANSACTION_SCHEMA`` and ``reason``.  Reasons in order:
    ``null_value``, ``malformed_json`` (not a JSON object), ``missing_amount``,
    ``missing_time``, ``bad_time`` (time null, not text, or not an ISO UTC instant).
    Unknown fields are ignored.

    The decode runs as successive projections -- parse, pick fields, type them,
    classify -- so every parse and lookup is evaluated once per record.
    """
    keep = keep or ["topic", "partition", "offset", "key"]
    parsed = df.select(*keep, "value", J.parse_object(F.col("value")).alias("_v"))
    fields = parsed.select(
        *keep,
        "value",
        F.col("_v").isNotNull().alias("_obj"),
        J.text_or_null(F.col("_v"), "$.name").alias("name"),
        J.field(F.col("_v"), "$.amount").alias("_a"),
        J.field(F.col("_v"), "$.time").alias("_t"),
    )
    typed = fields.select(
        *keep,
        "value",
        "_obj",
        "name",
        J.lenient_int_value(F.col("_a")).alias("amount"),
        F.col("_a").isNotNull().alias("_has_a"),
        F.col("_t").isNotNull().alias("_has_t"),
        J.text_value(F.col("_t")).alias("_tt"),
    )
    timed = typed.select(
        *keep, "value", "_obj", "name", "amount", "_has_a", "_has_t",
        parse_iso_instant_millis(F.col("_tt")).alias("time"),
    )
    reason = _first_reason(
        (F.col("value").isNull(), "null_value"),
        (~F.col("_obj"), "malformed_json"),
        (~F.col("_has_a"), "missing_amount"),
        (~F.col("_has_t"), "missing_time"),
        (F.col("time").isNull(), "bad_time"),
    )
    return timed.select(*keep, "value", "name", "amount", "time", reason.alias("reason"))


def classify_posts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode post feed records for the indexer.

    Output columns: ``keep`` (default topic, partition, offset, timestamp, value),
    ``id_str`` (top-level id_str when JSON text), ``followers`` (see
    ``functions.json.count_value``), ``user_id`` (user.id when a 64-bit integer),
    ``text`` (when JSON text), ``is_object`` and ``reason``.  Reasons in order:
    ``null_value``, ``malformed_json``, ``missing_user`` (user absent, null or not
    an object), ``bad_followers`` (count absent, null, text or any other non-number).
    """
    keep = keep or ["topic", "partition", "offset", "timestamp", "value"]
    cols = list(dict.fromkeys([*keep, "value"]))
    parsed = df.select(*cols, J.parse_object(F.col("value")).alias("_v"))
    fields = parsed.select(
        *cols,
        F.col("_v").isNotNull().alias("is_object"),
        J.text_or_null(F.col("_v"), "$.id_str").alias("id_str"),
        J.text_or_null(F.col("_v"), "$.text").alias("text"),
        J.field(F.col("_v"), "$.user").alias("_u"),
    )
    users = fields.select(
        *cols, "is_object", "id_str", "text",
        F.coalesce(J.json_kind(F.col("_u")), F.lit("absent")).alias("_uk"),
        J.count_value(J.field(F.col("_u"), "$.followers_count")).alias("followers"),
        J.int64_value(J.field(F.col("_u"), "$.id")).alias("user_id"),
    )
    reason = _first_reason(
        (F.col("value").isNull(), "null_value"),
        (~F.col("is_object"), "malformed_json"),
        (F.col("_uk") != "object", "missing_user"),
        (F.col("followers").isNull(), "bad_followers"),
    )
    return users.select(*keep, "id_str", "followers", "user_id", "text", "is_object", reason.alias("reason"))
