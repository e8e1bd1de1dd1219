"""Token expressions.

Two tokenizers are used across the jobs:

* ``word_tokens`` -- the running word count's rule: lower-case the line, then cut
  at every run of characters other than ASCII letters, ASCII digits and underscore.
  Empty pieces at the end are dropped and one empty piece at the start is kept, so
  an empty line gives one empty token and ``" hi"`` gives ``""`` and ``"hi"``.
* ``text_tokens`` -- the matching rule for tracked terms and searches: maximal runs
  of Unicode letters, digits and underscore, lower-cased.

Both are JVM-side expressions, so tokenizing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate word-count tokens: anything but ASCII letters, digits, underscore.
WORD_SEPARATOR = "[^A-Za-z0-9_]+"
# A text-match token: a maximal run of Unicode letters, digits and underscore.
TEXT_TOKEN = r"[\p{L}\p{N}_]+"


def word_tokens(line: Column) -> Column:
    """Array of word-count tokens of ``line`` (null for a null line).

    Separators at the end give no token, those at the start an empty one, as does an empty line; a line of separators only gives none.
    """

    def without_last(parts: Column) -> Column:
        size = F.size(parts)
        ended = (size > 1) & (F.element_at(parts, -1) == "")
        return F.when(~ended, parts).when((size == 2) & (parts[0] == ""), F.slice(parts, 1, 0)).otherwise(F.slice(parts, 1, size - 1))

    # The array of one binds the parts, so each line is split once.
    return F.when(line.isNotNull(), F.transform(F.array(F.split(F.lower(line), WORD_SEPARATOR, -1)), without_last)[0])


def text_tokens(text: Column) -> Column:
    """Array of lower-cased Unicode word tokens of ``text`` (null for null text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TEXT_TOKEN), 0)
