"""Test items that occur inside documents, found by MinHash containment.

For each of SAMPLES hash functions an item is represented by its shingle of the smallest hash. A document that
contains a share c of the item has each of these with probability c, however long it is; so
the samples found in it estimate the containment, where a Jaccard similarity would vanish beside a
long text. Items are partitioned by size: how many samples must be found depends on the size class. Candidates
are verified by the exact share of the item's shingles. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.steps import stored, table

SAMPLES = 16
#: Samples that must be found for items of up to so many shingles. An item contained to 0.8 misses 4 of 16 once in 10**7.
CLASSES = ((8, 1), (32, 3), (2**31 - 1, 4))
#: Rows up to which a side is broadcast: 16 to 40 bytes each.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case; null has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words. Shorter texts and null have none."""
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    run = lambda h: F.when(F.size(h) >= width, F.transform(F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.xxhash64(*(F.element_at(h, (i + k).cast("int")) for k in range(width)))))
    return F.coalesce(F.transform(F.array(hashes), run)[0], F.array().cast("array<bigint>"))


def small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it has few rows; otherwise Spark shuffles both sides of its joins."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(documents: DataFrame, items: DataFrame, share: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id, item_id and containment for each item of which a document has ``share`` of the shingles or more.

    A shorter item than ``width`` words is one shingle of its own width, so a document must hold all of it. Items without a word are never
    found. Rows that repeat an id count as one text each, and the largest containment is given. Empty tables give no rows.
    """
    sized = items.select("item_id", "text", F.least(F.size(words(F.col("text"))), F.lit(width)).alias("words"))
    widths = {r.words for r in sized.where("words > 0").select("words").distinct().collect()}  # ``width`` values at most
    found = [_contained(documents, sized.where(F.col("words") == w), share, w) for w in sorted(widths | {width})]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _contained(documents: DataFrame, items: DataFrame, share: float, width: int) -> DataFrame:
    """``contained_items`` of one width; items of fewer words are never found."""
    sets = stored(items.select("item_id", F.array_distinct(shingles(F.col("text"), width)).alias("item")).where("size(item) > 0").withColumn("item_row", F.monotonically_increasing_id()), "items")
    needed = F.lit(CLASSES[-1][1])
    for size, n in reversed(CLASSES[:-1]):
        needed = F.when(F.size("item") <= size, n).otherwise(needed)
    samples = sets.select("item_row", needed.alias("needed"), F.explode("item").alias("shingle"))
    samples = samples.select("item_row", "needed", "shingle", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1))).alias("k"))
    samples = samples.groupBy("item_row", "needed", "k").agg(F.min_by("shingle", F.xxhash64("shingle", "k")).alias("shingle"))
    samples = stored(samples.groupBy("shingle", "item_row", "needed").agg(F.bit_or(F.expr("shiftleft(1, k)")).alias("found")), "samples")

    rows = documents.select("doc_id", F.explode(shingles(F.col("text"), width)).alias("shingle"))
    hits = rows.join(small(samples), "shingle").groupBy("doc_id", "item_row", "needed").agg(F.bit_or("found").alias("found"))
    candidates = stored(hits.where("bit_count(found) >= needed").select("doc_id", "item_row"), "candidates")

    texts = documents.select("doc_id", "text").join(small(candidates.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", shingles(F.col("text"), width).alias("document"))
    pairs = candidates.join(small(sets), "item_row").join(texts, "doc_id")
    exact = pairs.select("doc_id", "item_id", (F.size(F.array_intersect("item", "document")) / F.size("item")).alias("containment"))
    return exact.where(F.col("containment") >= share)


def query_contained_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that any document contains to 0.8 or more, by five-word shingles."""
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
