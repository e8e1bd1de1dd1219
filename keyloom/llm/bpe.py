"""Byte-pair encoding of texts to token ids, and decoding back, with the vocabulary file of a public tokenizer.

The file names its merges in order of rank. A word starts as its bytes; the two neighbouring parts of
the lowest rank are joined until no pair of neighbours has a rank. The parts and
the ranks between them lie in contiguous arrays: each step scans the ranks for the
minimum, deletes the boundary there and looks up the two ranks beside it. Words of about the same length
are encoded together, one row of a matrix each. A task encodes every distinct word once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import text_arrays as ta
from keyloom.llm.steps import map_batches, table

NO_RANK = 2**30
#: Words with more bytes are encoded one by one.
ROW_BYTES = 64
#: Distinct words that a task remembers.
REMEMBERED = 2**18
SPACES = regex.compile(r"\p{White_Space}+")
#: Characters at which str.split() cuts and the tokenizer doesn't.
CONTROLS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Vocabulary:
    """The tables of a vocabulary file: ids of bytes, merges, token texts and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_characters()
        self.inner = np.array([ids[letters[b]] for b in range(256)], np.int32)
        self.last = np.array([ids[letters[b] + end] for b in range(256)], np.int32)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in spec["model"]["merges"]], np.int64)
        made = np.array([ids[a + b] for a, b in spec["model"]["merges"]], np.int32)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = np.append(keys[order], 2**62), np.append(order, NO_RANK).astype(np.int32), made
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        texts = [texts.get(i, "").encode() + b" " for i in range(max(texts) + 1)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, NO_RANK if there is none; -1 stands for no token."""
        key = a.astype(np.int64) << 32 | b
        at = np.searchsorted(self.keys[:-1], key)
        return np.where((self.keys[at] == key) & (b >= 0), self.ranks[at], NO_RANK)


def merge_rows(parts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The token ids of each row, filled up with -1 as the rows are given: each has the ids of one word's bytes."""
    out = np.full(parts.shape, -1, np.int32)
    rows = np.arange(len(parts))
    ranks = np.concatenate([vocabulary.rank(parts[:, :-1], parts[:, 1:]), np.full((len(parts), 1), NO_RANK, np.int32)], axis=1)
    while len(rows):
        here = np.arange(len(rows))
        at = ranks.argmin(axis=1)
        rank = ranks[here, at]
        going = rank != NO_RANK
        if not going.all():
            out[rows[~going], : parts.shape[1]] = parts[~going]
            rows, parts, ranks, at, rank = rows[going], parts[going], ranks[going], at[going], rank[going]
            here = here[: len(rows)]
        if not len(rows):
            break
        parts[here, at] = vocabulary.made[rank]
        kept = np.arange(parts.shape[1]) != (at + 1)[:, None]
        parts = parts[kept].reshape(len(rows), -1)
        ranks = ranks[kept].reshape(len(rows), -1)
        end = parts.shape[1] - 1
        following = np.where(at < end, parts[here, np.minimum(at + 1, end)], -1)
        ranks[here, at] = vocabulary.rank(parts[here, at], following)
        first = at > 0
        ranks[here[first], at[first] - 1] = vocabulary.rank(parts[here[first], at[first] - 1], parts[here[first], at[first]])
    return out


def merge_long(parts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The token ids of one long word. All places of the lowest rank are joined in one step, from left to right."""
    while len(parts) > 1:
        ranks = vocabulary.rank(parts[:-1], parts[1:])
        least = ranks.min()
        if least == NO_RANK:
            break
        at = np.flatnonzero(ranks == least)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        parts[at] = vocabulary.made[least]
        parts = np.delete(parts, at + 1)
    return parts


def encode_words(data: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the words, whose bytes follow each other in data, and the number of ids before each word."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    letters = vocabulary.inner[data]
    letters[starts[1:] - 1] = vocabulary.last[data[starts[1:] - 1]]
    ids = np.full(len(data), -1, np.int32)  # a word has no more tokens than bytes: they take the places of its first ones
    order = np.argsort(lengths, kind="stable")
    short = np.searchsorted(lengths[order], ROW_BYTES, "right")
    for i in order[short:]:
        found = merge_long(letters[starts[i] : starts[i + 1]], vocabulary)
        ids[starts[i] : starts[i] + len(found)] = found
    for first in range(0, short, 4096):
        chosen = order[first : min(first + 4096, short)]
        places = starts[chosen][:, None] + np.arange(lengths[chosen[-1]])
        used = places < starts[chosen + 1][:, None]
        parts = np.where(used, letters[np.where(used, places, 0)], -1)
        ids[places[used]] = merge_rows(parts, vocabulary)[used]
    return ids[ids >= 0], np.concatenate([[0], np.cumsum(ids >= 0)])[starts]


class Encoder:
    """Encodes texts, remembering the tokens of every chunk between white space that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.index = {t: i for i, t in enumerate(special)}
        self.ids, self.starts = np.array(list(special.values()), np.int32), np.arange(len(special) + 1)

    def chunks(self, text: str) -> list[str]:
        """The text's parts between white space; special tokens are parts of their own."""
        if self.specials and "<|" in text:
            parts = self.specials.split(text)
            return [c for n, part in enumerate(parts) for c in ([part] if n % 2 else self.plain_chunks(part))]
        return self.plain_chunks(text)

    def plain_chunks(self, text: str) -> list[str]:
        return [c for c in SPACES.split(text) if c] if CONTROLS.search(text) else text.split()

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not met so far. They are composed (NFC) and lower-cased letter by letter first."""
        text = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower() + "\n"
        data = np.frombuffer(self.words.sub(r"\g<0> ", text).encode(), np.uint8)  # a space after each word, a line for each chunk
        marks = np.flatnonzero((data == 0x20) | (data == 0x0A))
        chunk_ends = data[marks] == 0x0A
        lengths = np.diff(marks, prepend=-1)[~chunk_ends] - 1
        ids, before = encode_words(data[(data != 0x20) & (data != 0x0A)], lengths, self.vocabulary)
        self.index.update(zip(chunks, range(len(self.index), len(self.index) + len(chunks))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + before[np.cumsum(~chunk_ends)[chunk_ends]]])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the offsets of each text's."""
        if len(self.index) > REMEMBERED:
            self.forget()
        chunks = [self.chunks(t) for t in texts]
        if new := list(set().union(*chunks) - self.index.keys()):
            self.learn(new)
        counts = np.concatenate([[0], np.cumsum([len(c) for c in chunks])])
        numbers = np.fromiter(map(self.index.__getitem__, chain.from_iterable(chunks)), np.int64, counts[-1])
        each = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate([[0], np.cumsum(each)])
        return self.ids[np.repeat(self.starts[numbers] - ends[:-1], each) + np.arange(ends[-1])], ends[counts]


def tokenizer_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """The rows of ``documents`` with ``ids``, the token ids of ``text``, in its place (or in place of a column of that name).

    path: a vocabulary file with word ends, by default word_bpe_49k.json in the folder TOKENIZER_DIR; only the driver reads it.
    A null, empty or blank text has no tokens. No special tokens are added; those written out in a text count as such.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file(path)))
    rest = [c for c in documents.columns if c not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in ta.slices(batches, most=ta.SMALL_SLICE_BYTES):
            ids, offsets = encoder.encode(pc.fill_null(batch.column("text"), "").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], [*rest, "ids"])

    given = documents.select(*rest, "text")
    schema = given.drop("text").withColumn("ids", F.lit(None).cast("array<int>")).schema
    return given.transform(map_batches, run, schema)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the texts of the tokens in ``ids`` joined by one space. No tokens give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file(path)))
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, starts = vocabulary.value.text, vocabulary.value.text_offsets
        sizes = np.diff(starts)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                counts = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()
                ids = pc.list_flatten(batch.column("ids")).to_numpy()
                each = sizes[ids]
                ends = np.concatenate([[0], np.cumsum(each)])
                data = text[np.repeat(starts[ids] - ends[:-1], each) + np.arange(ends[-1])].tobytes()
                cuts = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
                decoded = pa.array([data[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), decoded], [*columns, "decoded"])

    given = encoded.select(*columns)
    return given.transform(map_batches, run, given.withColumn("decoded", F.lit(None).cast("string")).schema)


def query_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text that they decode to."""
    tokens = decode(encode(table(spark, root, "documents").select("doc_id", "text")))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
