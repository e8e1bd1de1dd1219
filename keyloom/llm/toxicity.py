"""Toxicity of texts, also of words disguised by look-alike characters, spacing or repetition.

A disguised word is read as the output of a noisy channel. Every character of a suspicious span
opens a small lattice: it may stand for itself, for a letter that it resembles, for nothing (a
separator, a repeated letter) or be a mark after the word. The Viterbi path through the lattice is the most likely
original under a character trigram model of the corpus. Where letters were set apart, the corpus's words tell where
one word ends and the next begins. The restored text is then scored by its words and
word beginnings. Each piece of evidence is a feature whose rate among toxic training documents cannot be chance;
the strongest one decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.labelled import fold, training_labels, without_copies
from keyloom.llm.steps import map_batches, stored, table

#: Letters that a character can stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "h",
}
SEPARATORS = " .-_*~"
#: Natural logarithms of how likely the channel changes a character in each way.
SAME, LOOKS, GONE, AGAIN = 0.0, -1.5, -0.5, -0.5
#: The same for a letter written just twice, and for marks and digits that only follow a word. Other look-alikes always stand for letters.
TWICE = -6.0
PLAIN = dict.fromkeys("!|+(*#", -2.0) | dict.fromkeys("0123456789", -7.0)
#: Words of the corpus by which letters set apart are split, the most frequent first, and their bytes at most.
WORDS, WORD_BYTES = 2**17, 24
#: Characters of spans whose originals are remembered.
REMEMBERED = 40
#: Spans to restore: letters with look-alikes among them, single letters set apart, a letter three times in a row.
SUSPICIOUS = re.compile(
    r"(?<![^\W_])(?:"
    r"[^\W\d_]+[0-9@$!|+(€£*#]+[\w@$!|+(€£*#]*"
    r"|[0-9@$!|+(€£#]+[^\W\d_][\w@$!|+(€£*#]*"
    r"|[^\W_](?:[ .\-_*~][^\W_]){3,}(?![^\W_])"
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
    r")"
)
#: Bytes that aren't part of a letter of any script.
NO_LETTER = np.array([not (chr(b).isalpha() and b < 128) and b < 128 for b in range(256)])
#: Characters of the trigram model: a word's edge, a to z, any other letter.
SYMBOLS = 28
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 if b >= 0xC0 else 255 if b >= 0x80 else 0 for b in range(256)], np.uint8)
#: Word beginnings of so many bytes are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
#: Features that a model keeps at most, the surest first.
FEATURES = 2**16


class Characters(NamedTuple):
    """trigrams: log P(character | the two before it), SYMBOLS**3 numbers in nested lists. words: log P(word) of frequent words."""

    trigrams: list
    words: dict[str, float]


def frequent_words(documents: DataFrame) -> dict[str, float]:
    """log P(word) of the WORDS most frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, most=ta.SMALL_SLICE_BYTES):
            data, offsets = ta.utf8(batch.column("text"))
            data = ta.LOWER[data]
            starts, ends, _ = ta.words(data, offsets, NO_LETTER)
            short = ends - starts <= WORD_BYTES
            starts, ends = starts[short], ends[short]
            _, first, n = np.unique(ta.span_hashes(data, starts, ends), return_index=True, return_counts=True)
            flat = data.tobytes()
            found = [flat[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(n)], ["word", "n"])

    counts = documents.select("text").transform(map_batches, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    total = sum(r.n for r in rows)
    return {bytes(r.word).decode(errors="replace"): float(np.log(r.n / total)) for r in rows}


def character_model(documents: DataFrame) -> Characters:
    """The characters and words of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in ta.slices(batches):
            x = _SYMBOL[ta.LOWER[ta.utf8(batch.column("text"))[0]]]
            x = np.concatenate([[0, 0], x[x != 255], [0]]).astype(np.int32)
            counts += np.bincount((x[:-2] * SYMBOLS + x[1:-1]) * SYMBOLS + x[2:], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["trigram", "n"])

    counts = np.zeros(SYMBOLS**3)
    for row in documents.select("text").transform(map_batches, run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row.trigram] = row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 0.5  # what follows the last character alone, for rare contexts
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    trigrams = np.log((counts + 5 * backed[None]) / (counts.sum(axis=2, keepdims=True) + 5))
    return Characters(trigrams.tolist(), frequent_words(documents))


def split(letters: str, words: dict[str, float]) -> str:
    """The letters with spaces between the words that they most likely are. A letter outside known words costs more than any known word."""
    unknown = min(words.values(), default=0.0) - 5
    best, came = [0.0], [0]
    for end in range(1, len(letters) + 1):
        score, start = best[end - 1] + unknown, end - 1
        for a in range(max(0, end - WORD_BYTES), end):
            known = words.get(letters[a:end])
            if known is not None and best[a] + known > score:
                score, start = best[a] + known, a
        best.append(score), came.append(start)
    out, end = [], len(letters)
    while end:
        out.append(letters[came[end] : end])
        end = came[end]
    return " ".join(reversed(out))


def restore(span: str, characters: Characters) -> str:
    """The most likely original of a disguised word: the Viterbi path through its character lattice, in time linear in the span."""
    span, model = span.lower(), characters.trigrams
    plain_from = len(span.rstrip("".join(PLAIN)))
    symbol = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    # A path is its last letter and the path before it. Once in state None, a path only passes marks after the last word.
    paths: dict[tuple[int, int] | None, tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for i, c in enumerate(span):
        options = [(letter, symbol(letter), LOOKS) for letter in LOOKALIKES.get(c, "")]
        if c.isalpha():
            options.append((c, symbol(c), SAME))
        if c in SEPARATORS:
            options.append(("", 0, GONE))
        if i and c == span[i - 1]:
            if c in (span[i - 2 : i - 1] if i > 1 else "", span[i + 1 : i + 2]):
                options.append(("", 0, AGAIN))
            elif c.isalpha():  # two look-alikes are a double letter, as in a$$
                options.append(("", 0, TWICE))
        following: dict[tuple[int, int] | None, tuple[float, tuple | None]] = {}
        for state, (score, path) in paths.items():
            if i >= plain_from and (state is None or c != span[i - 1 : i]):
                total = score + PLAIN[c] + (model[state[0]][state[1]][0] if state else 0)
                if None not in following or total > following[None][0]:
                    following[None] = (total, path)
            if state is None:
                continue
            a, b = state
            for letter, s, cost in options or [(c, symbol(c), SAME)]:
                to, total = (a, b), score + cost
                if letter:
                    to, total = (b, s), total + model[a][b][s]
                if to not in following or total > following[to][0]:
                    following[to] = (total, (letter, path) if letter else path)
        paths = following
    _, path = max(((score + (model[state[0]][state[1]][0] if state else 0), path) for state, (score, path) in paths.items()), key=lambda x: x[0])
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer:
    """Restores the suspicious spans of texts, each distinct short span once."""

    def __init__(self, characters: Characters):
        self.characters, self.known = characters, {}

    def original(self, span: str) -> str:
        """The restored span; if its letters were set apart, also split into words."""
        whole = restore(span, self.characters)
        if len(span) > 3 and span[1] in SEPARATORS and span[3] in SEPARATORS:
            return f"{whole} {split(whole, self.characters.words)}"
        return whole

    def span(self, match: re.Match) -> str:
        found = match[0]
        if len(found) > REMEMBERED:
            return f"{found} {self.original(found)}"
        if found not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[found] = self.original(found)
        return f"{found} {self.known[found]}"

    def texts(self, column: pa.Array) -> pa.Array:
        """The texts with the restored word after each suspicious span."""
        return pa.array([SUSPICIOUS.sub(self.span, t) for t in pc.fill_null(column, "").to_pylist()], pa.large_string())


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes of the distinct words of a slice (a row each), the word at each place, and each text's offsets in the places."""
    data, offsets = ta.utf8(texts)
    data = ta.LOWER[data]
    starts, ends, word_offsets = ta.words(data, offsets, NO_LETTER)
    _, first, word = np.unique(ta.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    found = [ta.span_hashes(data, starts, ends)]
    for size in BEGINNINGS:
        found.append(np.where(ends - starts >= size, ta.span_hashes(data, starts, np.minimum(ends, starts + size)) + np.uint64(1), found[0]))
    return np.stack(found, axis=1).view(np.int64), word, word_offsets


def surest(documents: DataFrame, characters: Characters, base: float, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features in order and the toxic share of the documents with each. Whole words at first; given these, beginnings of all other words."""
    shared = documents.sparkSession.sparkContext.broadcast((characters, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, known = shared.value
        restorer = Restorer(characters)
        for batch in ta.slices(batches, most=ta.SMALL_SLICE_BYTES):
            found, word, offsets = features(restorer.texts(batch.column("text")))
            used = np.ones(len(found), bool) if known is None else ~np.isin(found[:, 0], known)
            found = found[:, :1] if known is None else found[:, 1:]
            toxic = batch.column("label").to_numpy()
            for label in (0, 1):
                words = (np.unique(word[a:b]) for a, b, x in zip(offsets[:-1], offsets[1:], toxic) if x == label)
                values, n = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(found[w[used[w]]]) for w in words)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n * label), pa.array(n * (1 - label))], ["feature", "toxic", "clean"])

    counts = documents.transform(map_batches, run, "feature long, toxic long, clean long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).withColumn("share", F.expr("t / (t + c)"))
    chance = F.expr(f"(t + c) * (share * ln(share / {base}) + if(c = 0, 0, (1 - share) * ln((1 - share) / {1 - base})))")
    sure = counts.where((F.col("t") >= 3) & (F.col("share") > base)).select("feature", "t", "c", chance.alias("sure")).where(f"sure > {np.log(1e6)}")
    rows = sorted(sure.orderBy(F.desc("sure"), "feature").limit(FEATURES).collect())
    return np.array([r.feature for r in rows], np.int64), np.array([(r.t + 2 * base) / (r.t + r.c + 2) for r in rows], float)


def fit(documents: DataFrame, labels: DataFrame, characters: Characters) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes in order, the toxic share of documents with each, and the share of all. labels: doc_id and label, of bounded size."""
    total, positive = labels.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    base = (positive + 1) / (total + 2)
    labelled = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "label")
    words, shares = surest(labelled, characters, base)
    beginnings, more = surest(labelled, characters, base, words)
    known = np.concatenate([words, beginnings])
    order = np.argsort(known)
    return known[order], np.concatenate([shares, more])[order], base


def score(documents: DataFrame, characters: Characters, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """The rows of ``documents`` with ``score``, from 0 to 1: how likely the text is toxic.

    A null or empty text, and one without any evidence, scores the share of toxic documents halved.
    """
    shared = documents.sparkSession.sparkContext.broadcast((characters, *model))
    columns = [c for c in documents.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, known, share, base = shared.value
        restorer = Restorer(characters)
        for batch in ta.slices(batches, most=ta.SMALL_SLICE_BYTES):
            found, word, offsets = features(restorer.texts(batch.column("text")))
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            evidence = np.where(known[at] == found, share[at], 0).max(axis=1, initial=0) if len(known) else np.zeros(len(found))
            strongest = np.maximum(ta.reduced(np.maximum, evidence[word], offsets, 0.0), base / 2)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(strongest)], [*columns, "score"])

    given = documents.select(*columns)
    return given.transform(map_batches, run, given.withColumn("score", F.lit(None).cast("double")).schema)


def query_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from labelled documents of two folds in three; the third is held out."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    characters = character_model(documents)
    labels = without_copies(documents, training_labels(table(spark, root, "labels"), "toxic", fold(3) != 1))
    model = fit(documents, stored(labels, "labels"), characters)
    return score(documents, characters, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
