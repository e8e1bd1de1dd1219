"""Token ids and decoded texts equal those of the public tokenizer library, for odd texts too."""

import os

from tokenizers import Tokenizer

from keyloom.llm import bpe

# Made up for the test: letters of many scripts, runs without spaces, controls, special tokens written out.
TEXTS = [
    None, "", "  \n\t ", "Hello, world! It's 2024.", "café café STRASSE Straße", "ΟΔΟΣ İstanbul", "a\x1cb\x85c d e\x1f",
    "<|endoftext|> and <|startoftext|>x<|endof", "a" * 70, "ab" * 3000, "!?" * 50 + "...", "漢字かな \U0001f600\U0001f600", "we'll they've I'd 'S '", "x\u0000y ﻿ z",
    "Hello, world! It's 2024.", "ǅ ﬁ ẞ", "12345 ٣٤ ½",
]


def test_equals_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(rows)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False), repr(text)


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_distinct_words_are_not_all_remembered():
    """A task's memory must not grow with the words of its texts; those are numbers, made up for the test."""
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.tokenizer_file(None)))
    for first in range(0, 450_000, 150_000):
        ids, offsets = encoder.encode([" ".join(map(str, range(first, first + 150_000)))])
        assert offsets[-1] == len(ids) >= 150_000
    assert len(encoder.index) < 400_000
