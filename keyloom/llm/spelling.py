"""Groups spelling variants: words one edit apart, found by k-d trees over letter counts.

Inserting or deleting a letter changes the letter counts of a word by one, replacing a letter by two. So all words one edit away
lie within a small box around a word's counts. A k-d tree for each word length cuts the space of counts into blocks of a few
thousand words. It is built from a sample, which decides the sizes of the blocks but not what they hold. A word is looked
up in each block that its box touches, among words of its own length and of one letter more; there a tree over all words of the
block prunes again, and the order of the letters decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.steps import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words that the blocks are cut by at most; and how many words a block should hold, as long as a block gets eight of the sample.
SAMPLE_WORDS = 100_000
BLOCK_WORDS = 8_192
#: Words in a leaf of the tree within a block.
LEAF_WORDS = 32
#: Letters are counted in so many classes, by code point. Letters that share a class only widen the search.
CLASSES = 32


def words(text: Column) -> Column:
    """All runs of Latin letters of a text, A-Z in lower case. Null gives null."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def frequent_words(found: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """word and n, its number of rows in ``found`` (word), for words of ``letters`` code points and ``times`` rows or more."""
    return found.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def codes(found: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).reshape(len(found), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    places = np.arange(len(points))[:, None] * CLASSES + points % CLASSES
    return np.bincount(places.ravel(), minlength=len(points) * CLASSES).reshape(len(points), CLASSES)


def grow(counts: np.ndarray, most: int, rows: np.ndarray | None = None):
    """A k-d tree: (letter, threshold, tree up to it, tree above it), or in a leaf the rows of at most ``most`` points, more only if all are equal."""
    rows = np.arange(len(counts)) if rows is None else rows
    here = counts[rows]
    if len(rows) <= most or (here == here[0]).all():
        return rows
    letter = int(here.var(axis=0).argmax())
    values = here[:, letter]
    threshold = min(int(np.median(values)), int(values.max()) - 1)
    return letter, threshold, grow(counts, most, rows[values <= threshold]), grow(counts, most, rows[values > threshold])


def touched(tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that reach its box by at most ``more`` letters more and ``fewer`` less; with 0 and 0, those that lie in it."""
    none = np.zeros(len(counts), np.int64)
    todo = [(tree, np.arange(len(counts)), none, none, {})]
    while todo:
        node, rows, lacking, spare, box = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        letter, threshold, low, high = node
        values = counts[rows, letter]
        least, most = box.get(letter, (0, np.inf))
        down = spare - np.maximum(values - most, 0) + np.maximum(values - threshold, 0)
        up = lacking - np.maximum(least - values, 0) + np.maximum(threshold + 1 - values, 0)
        for child, lack, excess, bounds in ((low, lacking, down, (least, threshold)), (high, up, spare, (threshold + 1, most))):
            near = (lack <= more) & (excess <= fewer)
            todo.append((child, rows[near], lack[near], excess[near], box | {letter: bounds}))


def one_edit_apart(asked: np.ndarray, members: np.ndarray, tree) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and ``members`` (codes) one edit apart; members are as long or one letter longer. tree: over the members' letter counts.

    An edit leaves the first half of a word or its second half as it was, so only words that share a half are compared letter by letter.
    """
    length, added = asked.shape[1], members.shape[1] - asked.shape[1]
    half = length // 2
    power = np.cumprod(np.full(length + 1, 0x9E3779B97F4A7C15, np.uint64))
    key = lambda letters: (letters * power[: letters.shape[1]]).sum(axis=1, dtype=np.uint64)
    first, last = (key(asked[:, :half]), key(members[:, :half])), (key(asked[:, half:]), key(members[:, half + added :]))
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, rows in touched(tree, letter_counts(asked), 1, 1 - added):
        i, j = np.nonzero((first[0][rows, None] == first[1][leaf]) | (last[0][rows, None] == last[1][leaf]))
        a, b = asked[rows[i]], members[leaf[j]]
        if added:  # as many letters agree from the front and from the back as the shorter word has
            front, back = a == b[:, :-1], (a == b[:, 1:])[:, ::-1]
            agree = lambda same: np.where(same.all(axis=1), length, same.argmin(axis=1))
            near = agree(front) + agree(back) >= length
        else:
            near = (a != b).sum(axis=1) == 1
        found.append((rows[i[near]], leaf[j[near]]))
    return tuple(map(np.concatenate, zip(*found)))


def by_length(found: list[str]) -> dict[int, np.ndarray]:
    """The rows of the words of each length; empty ones are passed over."""
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths) if n}


def cut_blocks(counts: DataFrame) -> tuple[dict, int]:
    """For each word length a tree whose leaves are ranges of block numbers; and the number of all blocks.

    Words with equal letter counts can't be cut by them; where they outgrow a block, they are dealt to several.
    """
    total = counts.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = [r.word for r in counts.where(F.pmod(F.xxhash64("word"), F.lit(2**20)) < int(2**20 * share)).select("word").collect()]
    most, blocks = max(8, int(BLOCK_WORDS * share)), 0

    def numbered(node):
        nonlocal blocks
        if isinstance(node, tuple):
            return *node[:2], numbered(node[2]), numbered(node[3])
        start, blocks = blocks, blocks - (-len(node) // most)
        return range(start, blocks)

    trees = {n: numbered(grow(letter_counts(codes([sample[i] for i in rows])), most)) for n, rows in by_length(sample).items()}
    return trees, blocks


def dealt(counts: DataFrame, trees: dict) -> DataFrame:
    """Every word in its own block, as a member, and in each other block where a word one edit away may be.

    size (letters of the block's members), block, member, word, n. Of two words of one length, that of the lower block is looked up in the
    higher one; of two lengths, the shorter word among the longer ones.
    """

    def places(found: list[str], rows: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        points = letter_counts(codes([found[i] for i in rows]))
        tree, home = trees.get(size, range(1)), np.zeros(len(rows), np.int64)
        for leaf, at in touched(tree, points, 0, 0):
            home[at] = [leaf[zlib.crc32(found[rows[i]].encode()) % len(leaf)] for i in at]
        yield size, home, rows, True
        for leaf, at in touched(tree, points, 1, 1):
            for block in leaf:
                lower = rows[at[home[at] < block]]
                yield size, np.full(len(lower), block), lower, False
        for leaf, at in touched(trees.get(size + 1, range(1)), points, 1, 0):
            for block in leaf:
                yield size + 1, np.full(len(at), block), rows[at], False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            for length, rows in by_length(found).items():
                for size, block, at, member in places(found, rows, length):
                    fixed = [pa.array(np.full(len(at), size, np.int32)), pa.array(block.astype(np.int32)), pa.array(np.full(len(at), member))]
                    yield pa.RecordBatch.from_arrays(fixed + [batch.column(c).take(pa.array(at)) for c in ("word", "n")], ["size", "block", "member", "word", "n"])

    return counts.select("word", "n").mapInArrow(run, "size int, block int, member boolean, word string, n long")


def near_words(counts: DataFrame) -> DataFrame:
    """word, near and n (that of near): both directions of every two words of ``counts`` (word, n) that are one edit apart."""
    trees, blocks = cut_blocks(counts)

    def search(block: pa.Table) -> pa.Table:
        found, n = block.column("word").to_pylist(), block.column("n").to_numpy()
        member = block.column("member").to_numpy()
        own = np.flatnonzero(member)
        out = [(np.zeros(0, np.int64),) * 2]
        if len(own):
            members = codes([found[i] for i in own])
            tree = grow(letter_counts(members), LEAF_WORDS)
            i, j = one_edit_apart(members, members, tree)
            out.append((own[i], own[j]))
            for rows in by_length([w if not m else "" for w, m in zip(found, member)]).values():
                i, j = one_edit_apart(codes([found[i] for i in rows]), members, tree)
                out += [(rows[i], own[j]), (own[j], rows[i])]
        word, near = map(np.concatenate, zip(*out))
        return pa.table({"word": block.column("word").take(pa.array(word)), "near": block.column("word").take(pa.array(near)), "n": n[near]})

    rows = dealt(counts, trees).repartition(max(blocks, 1), "size", "block")
    return rows.groupBy("size", "block").applyInArrow(search, "word string, near string, n long")


def variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual spelling of each word of ``counts`` (word, n; each word once).

    Two words are near if one inserted, deleted or replaced code point turns one into the other. A word's form is its near word of the largest
    n (ties: the first in code-point order) if that n is ``ratio`` times its own or more, else null.

    Returns word, n, form, form_n, n_near (number of near words) and root: the last word on the way from form to form, the word itself if it has
    none. Null and empty words are left out; an empty table gives no rows.
    """
    counts = stored(counts.where("word <> ''").select("word", "n"), "words")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", "n", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"), F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
    )
    found = stored(found, "forms")
    # n grows by the ratio from form to form, which bounds the steps; each round doubles those taken.
    ends = found.agg(F.min("n"), F.max("n")).first()
    steps, bound = 1, ends[0]
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while bound and bound * ratio ** (steps + 1) <= ends[1]:
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
