"""Log-probabilities of texts under an n-gram model kept in a log-frequency Bloom filter.

Words and word pairs are counted over all training texts. A count is quantised to a level on a
logarithmic scale, and the filter holds the entries (n-gram, 1) to (n-gram, level). Repeated
membership probes, level by level, bring a count back; a false positive can only raise a level. The filter is as
large as its entries need and is broadcast. The entries of a corpus beyond about 2 GB outgrow a broadcast; the texts
then get the levels of their n-grams by a join, without false positives. Every count is kept either way.

A word's probability mixes its share of all words with how often it followed the word before. The
second part weighs little in fresh text and much just after pairs that say far more than
chance, as in a passage seen before. The model never gives all next words together more than 1,
apart from false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.llm import text_arrays as ta
from keyloom.llm.labelled import fold
from keyloom.llm.steps import stored, table

#: Bits of the filter for each entry; probes for an entry; blocks of the filter, which are built apart.
ENTRY_BITS, PROBES, BLOCKS = 8, 4, 256
#: Entries up to which the filter is broadcast: a byte each.
BROADCAST_ENTRIES = 2**28
#: Counts on neighbouring levels differ by these factors: of words, of pairs.
FACTORS = (1.3, 2.0)
#: Weight of the word before, in fresh text and after a telling pair; a pair tells if it is so much likelier than chance.
FRESH, SEEN, TELLING = 0.02, 0.8, 50.0
#: Words that make up more than a 2**20th of the corpus are looked up in memory, at most 2**20; others are joined.
FREQUENT = 2**20
END = np.uint64(0x2545F4914F6CDD1C)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end (even numbers), of each token with the one before (odd), and the texts' offsets.

    The first token of a text is paired with an end.
    """
    data, offsets = ta.utf8(texts)
    data = ta.LOWER[data]
    starts, ends, places = ta.words(data, offsets)
    every = np.insert(ta.span_hashes(data, starts, ends), places[1:], END) & ~np.uint64(1)
    before = np.concatenate([[END], every[:-1]]) & ~np.uint64(1)
    return every, ta.mix(before * np.uint64(3) + every) | np.uint64(1), places + np.arange(len(places))


def count(documents: DataFrame) -> DataFrame:
    """ngram and n: how often each word (even) and pair (odd) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = [], []

        def merged() -> pa.RecordBatch:
            found, at = np.unique(np.concatenate(values), return_inverse=True)
            total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
            values.clear(), counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total)], ["ngram", "n"])

        for batch in ta.slices(batches):
            words, pairs, _ = tokens(batch.column("text"))
            found, n = np.unique(np.concatenate([words, pairs]), return_counts=True)
            values.append(found), counts.append(n)
            if sum(map(len, values)) > 8_000_000:
                yield merged()
        if values:
            yield merged()

    return documents.select("text").mapInArrow(run, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))


def level(n: Column, pair: Column) -> Column:
    """The level of a count: 1 for a count of 1."""
    return F.when(pair, F.floor(F.log(n) / np.log(FACTORS[1]) + 1e-9)).otherwise(F.floor(F.log(n) / np.log(FACTORS[0]) + 1e-9)).cast("int") + 1


def bits(ngrams: np.ndarray, levels: np.ndarray | int, size: int) -> Iterator[np.ndarray]:
    """The bits of entries, one probe after the other. All lie in the block, of ``size`` bits, that the n-gram's top bits name."""
    size = np.uint64(size)
    entry = ta.mix(ngrams + np.asarray(levels, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (entry >> np.uint64(32)) | np.uint64(1)
    block = (ngrams >> np.uint64(56)) * size
    for k in range(PROBES):
        yield block + (entry + np.uint64(k) * step) % size


class Model:
    """The filter (None if it outgrows a broadcast), the mean count of words on each level, and the number of tokens and of distinct words."""

    def __init__(self, filled: np.ndarray | None, means: np.ndarray, total: int, distinct: int):
        self.filled, self.means, self.total, self.distinct = filled, means, total, distinct

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The level of each n-gram's count, 0 for one not seen: probes go on while all bits of the next level are set."""
        out, going = np.zeros(len(ngrams), np.int64), np.arange(len(ngrams))
        while len(going):
            asked, at = ngrams[going], out[going] + 1
            found = np.ones(len(going), bool)
            for bit in bits(asked, at, len(self.filled) * 8 // BLOCKS):
                found &= self.filled[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            going = going[found]
            out[going] += 1
        return out

    def log10(self, words: np.ndarray, pairs: np.ndarray, offsets: np.ndarray, levels: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """log10 of the probability of each text. levels: gives the level of each n-gram's count."""
        kinds, at = np.unique(words, return_inverse=True)
        level = levels(kinds)
        alone = ((self.means[np.minimum(level, len(self.means) - 1)] + 0.5) / (self.total + 0.5 * (self.distinct + 1)))[at]
        most = np.where(level > 0, FACTORS[0] ** level, 1)[at]
        both, where = np.unique(pairs, return_inverse=True)
        level = levels(both)
        # Before a text's first token stands an end, as at the end of every text, the last one too.
        follows = np.where(level > 0, FACTORS[1] ** (level - 1.0), 0)[where] / np.roll(most, 1)
        follows = np.minimum(follows, 1)
        tells = follows > TELLING * alone
        near, place = np.zeros(len(words), bool), np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
        for k in (1, 2, 3):
            near[k:] |= tells[:-k] & (place[k:] >= k)
        weight = np.where(near, SEEN, FRESH)
        return ta.reduced(np.add, np.log10(weight * follows + (1 - weight) * alone), offsets, 0.0)


def leveled(counts: DataFrame) -> DataFrame:
    """ngram and the level of its count."""
    return counts.select("ngram", level(F.col("n"), F.col("ngram") % 2 != 0).alias("level"))


def build(counts: DataFrame, most: int = BROADCAST_ENTRIES) -> Model:
    """The model of ``counts``, without a filter if that takes over ``most`` entries. Each block of the filter is filled in one task."""
    pair = F.col("ngram") % 2 != 0
    rows = counts.select(pair.alias("pair"), level(F.col("n"), pair).alias("level"), "n").groupBy("pair", "level").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()
    words = {r.level: r for r in rows if not r.pair}
    means = np.zeros(max(words, default=0) + 1)
    for k, r in words.items():
        means[k] = r.n / r.kinds
    model = Model(None, means, sum(r.n for r in words.values()), sum(r.kinds for r in words.values()))
    entries = sum(r.kinds * r.level for r in rows)
    if entries > most:
        return model
    size = 64 * (entries * ENTRY_BITS // (64 * BLOCKS) + 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            ngrams, levels = batch.column("ngram").to_numpy().view(np.uint64), batch.column("level").to_numpy().astype(np.int64)
            every = np.repeat(ngrams, levels)
            each = np.arange(len(every)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
            for bit in bits(every, each, size):
                order = np.sort(bit.astype(np.int64))
                edges = np.searchsorted(order, np.arange(BLOCKS + 1) * size)
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    blocks.setdefault(b, np.zeros(size, bool))[order[edges[b] : edges[b + 1]] - b * size] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array([np.packbits(x, bitorder="little").tobytes() for x in blocks.values()], pa.binary())], ["block", "bits"])

    model.filled = np.zeros(size * BLOCKS // 8, np.uint8)
    for r in leveled(counts).repartition(F.shiftrightunsigned("ngram", 56)).mapInArrow(fill, "block int, bits binary").toLocalIterator():
        model.filled[r.block * (size // 8) : (r.block + 1) * (size // 8)] = np.frombuffer(r.bits, np.uint8)
    return model


def with_levels(documents: DataFrame, counts: DataFrame, rate: Callable[[pa.RecordBatch, Callable], pa.RecordBatch], schema: StructType) -> DataFrame:
    """What ``rate`` makes of pieces of ``documents`` and a function that gives the levels of their n-grams.

    Each piece, of about SLICE_BYTES of text, asks once for each of its n-grams, and meets the answers in one task.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(ta.slices(batches)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, first + k))], [*batch.schema.names, "piece"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            pieces = batch.column("piece").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), len(pieces)]
            for a, b in zip(edges[:-1], edges[1:]):
                words, pairs, _ = tokens(batch.column("text").slice(a, b - a))
                asked = np.unique(np.concatenate([words, pairs])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(asked), pieces[a])), pa.array(asked)], ["piece", "ngram"])

    def answer(texts: pa.Table, found: pa.Table) -> pa.Table:
        ngrams, first = np.unique(found.column("ngram").to_numpy().view(np.uint64), return_index=True)
        level = found.column("level").to_numpy()[first].astype(np.int64)

        def levels(asked: np.ndarray) -> np.ndarray:
            if not len(ngrams):
                return np.zeros(len(asked), np.int64)
            at = np.minimum(np.searchsorted(ngrams, asked), len(ngrams) - 1)
            return np.where(ngrams[at] == asked, level[at], 0)

        return pa.Table.from_batches([rate(batch, levels) for batch in texts.drop_columns("piece").combine_chunks().to_batches()])

    pieces = stored(documents.mapInArrow(number, documents.withColumn("piece", F.lit(None).cast("long")).schema), "pieces")
    found = pieces.select("piece", "text").mapInArrow(ask, "piece long, ngram long").join(leveled(counts), "ngram")
    return pieces.groupBy("piece").cogroup(found.groupBy("piece")).applyInArrow(answer, schema)


def score(documents: DataFrame, counts: DataFrame, most: int = BROADCAST_ENTRIES) -> DataFrame:
    """The rows of ``documents``, without text, with n_tokens, n_known, train_tokens, base_score and score.

    score: the model's log10 probability of the text. base_score: that of independent words with exact counts and half a count for each
    word. A null or empty text is its end alone. With no training text every word is unknown. Columns of these names, and those
    named sums, others, row, more, sum and piece, are left out. most: entries up to which the filter is broadcast.
    """
    model = build(counts, most)
    words = counts.where("ngram % 2 = 0")
    frequent = sorted((r.ngram, r.n) for r in words.where(F.col("n") > model.total / FREQUENT).collect())
    shared = documents.sparkSession.sparkContext.broadcast((model, np.array([g for g, _ in frequent], np.int64), np.array([n for _, n in frequent], np.float64)))
    made = {"text", "n_tokens", "n_known", "train_tokens", "base_score", "score", "sums", "others", "row", "more", "sum", "piece"}
    rest = [c for c in documents.columns if c not in made]

    def rate(batch: pa.RecordBatch, levels: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        model, known, n = shared.value
        every, pairs, offsets = tokens(batch.column("text"))
        at = np.minimum(np.searchsorted(known, every.view(np.int64)), max(len(known) - 1, 0))
        found = known[at] == every.view(np.int64) if len(known) else np.zeros(len(every), bool)
        sums = ta.reduced(np.add, np.where(found, np.log10(n[at] + 0.5), 0) if len(known) else np.zeros(len(every)), offsets, 0.0)
        others = np.concatenate([[0], np.cumsum(~found)])[offsets]
        return pa.RecordBatch.from_arrays([
            *(batch.column(c) for c in rest), pa.array(np.diff(offsets)), pa.array(ta.reduced(np.add, found.astype(np.int64), offsets)), pa.array(sums),
            pa.array(model.log10(every, pairs, offsets, levels)), pa.ListArray.from_arrays(pa.array(others.astype(np.int32)), pa.array(every.view(np.int64)[~found])),
        ], [*rest, "n_tokens", "n_known", "sums", "score", "others"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            yield rate(batch, shared.value[0].levels)

    given = documents.select(*rest, "text")
    kinds = {"n_tokens": "long", "n_known": "long", "sums": "double", "score": "double", "others": "array<long>"}
    schema = given.drop("text").withColumns({c: F.lit(None).cast(k) for c, k in kinds.items()}).schema
    rated = given.mapInArrow(run, schema) if model.filled is not None else with_levels(given, counts, rate, schema)
    scored = stored(rated.withColumn("row", F.monotonically_increasing_id()), "scores")
    joined = scored.select("row", F.explode("others").alias("ngram")).join(words, "ngram").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5)).alias("sum"))
    nothing = float(np.log10(0.5))
    scale = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    known = F.coalesce("more", F.lit(0))
    return scored.join(joined, "row", "left").select(
        *rest, "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("sums") + F.coalesce("sum", F.lit(0.0)) + (F.size("others") - known) * nothing - F.col("n_tokens") * scale).alias("base_score"), "score",
    )


def query_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents under a model of four folds in five; the fifth is held out."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    counts = stored(count(documents.where(fold(5) != 1)), "ngram-counts")
    return score(documents.withColumn("held_out", fold(5) == 1), counts)
