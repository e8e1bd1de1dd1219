"""Token and instant expressions against plain-Python statements of the same rules, on random inputs."""

from __future__ import annotations

import random
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from keyloom.functions.instants import iso_instant_text, parse_iso_instant_millis
from keyloom.functions.tokens import text_tokens, word_tokens

# Made-up text: ASCII words, digits, underscores, punctuation, blanks, accented letters.
ALPHABET = list("abcXYZ019_ ,.!?'-\t") + ["é", "ß", "«", "»", "✓", "ñ"]


def java_split_tokens(line: str) -> list[str]:
    """Lower-case, split on runs of non-[A-Za-z0-9_], drop trailing empties, keep one leading empty."""
    low = line.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_tokens_match_the_split_rule(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    lines += ["", " hi", "!!!", "Hi, there.", "café_1 naïve", "  ", "a  ", "_"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["t"]) for r in df.select("i", word_tokens(F.col("line")).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split_tokens(line), repr(line)


def test_text_tokens_are_unicode_words(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(1000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, text string")
    got = {r["i"]: list(r["t"]) for r in df.select("i", text_tokens(F.col("text")).alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == re.findall(r"[^\W]+", text.lower()), repr(text)


def _python_parse(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?Z", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
    except ValueError:
        return None
    ms = int((frac or "0")[:3].ljust(3, "0"))
    return int(base.timestamp()) * 1000 + ms


def test_iso_instants_parse_and_render(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(1500):
        y = rng.choice([1969, 1970, 2024, 2026, 1900])
        mo, d = rng.randint(1, 13), rng.randint(1, 31)
        frac = rng.choice(["", ".1", ".12", ".123", ".1239", ".123456", ".000"])
        sep = rng.choice(["T", "T", "T", " "])
        end = rng.choice(["Z", "Z", "Z", "", "+00:00"])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}{frac}{end}")
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, text string")
    ts = parse_iso_instant_millis(F.col("text"))
    rows = df.select("i", F.unix_millis(ts).alias("ms"), iso_instant_text(ts).alias("back")).collect()
    for r in rows:
        want = _python_parse(texts[r["i"]])
        assert r["ms"] == want, texts[r["i"]]
        if want is not None:
            dt = datetime.fromtimestamp(want / 1000, tz=timezone.utc)
            text = dt.strftime("%Y-%m-%dT%H:%M:%S") + (f".{want % 1000:03d}" if want % 1000 else "") + "Z"
            assert r["back"] == text
