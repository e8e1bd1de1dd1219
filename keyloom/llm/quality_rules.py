"""Quality rules for texts, learnt as a decision list.

Each text gets a few statistics. Sequential covering finds rules for poor texts, such as ``symbols > 0.41 AND words <= 900``:
a rule grows by the threshold that tells the labelled texts of the growing fold apart best, and is then
pruned on the others. Texts that it covers are set aside before the next rule. The list becomes one ordered CASE expression. Labelled rows are only ever counted, by
statistic, range of values and label, so the driver sees a few hundred numbers for each step.
"""

from __future__ import annotations

from itertools import pairwise
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.labelled import training_labels
from keyloom.llm.steps import stored, table

#: What rules are made of, from the counts of ``measure``.
STATISTICS = {
    "words": "cast(n_words AS double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}
#: Thresholds tried for each statistic at most: halfway between neighbouring quantiles of the labelled texts.
THRESHOLDS = 64
MOST_RULES, MOST_CONDITIONS = 12, 4
#: Poor texts that a rule must cover in the growing fold, and their least share among the texts that it covers in the pruning fold.
LEAST_COVERED, LEAST_PRECISION = 3, 0.9
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each row's whole text; null counts as an empty text, which has 0 of everything.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``), n_marks (``.,;:!?``), n_capitals (A-Z), n_digits, n_lines (with a
    word), n_dup_lines (equal to an earlier one), n_repeat_words (words in runs of three that occur twice or more), and STATISTICS.
    """
    count = lambda of: F.regexp_count("text", F.lit(of)).cast("long")
    split = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("words"), F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        count("[#*$%&|<>]").alias("n_symbols"), count("[.,;:!?]").alias("n_marks"), count("[A-Z]").alias("n_capitals"), count("[0-9]").alias("n_digits"),
    )
    counted = split.selectExpr(
        "*", "cast(size(words) AS bigint) AS n_words", "aggregate(words, 0L, (n, w) -> n + char_length(w)) AS word_chars", "cast(size(lines) AS bigint) AS n_lines",
        "cast(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        "CASE WHEN size(words) > 2 THEN transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])) ELSE array() END AS runs",
    ).drop("words", "lines")
    # Equal runs lie side by side once sorted; the words of those that have an equal one are then counted once each.
    ordered = counted.withColumn("sorted", F.expr("CASE WHEN size(array_distinct(runs)) < size(runs) THEN sort_array(transform(runs, (h, i) -> struct(h, i))) ELSE array() END")).drop("runs")
    again = ordered.withColumn("again", F.expr("sort_array(transform(filter(sorted, (r, k) -> r.h <=> get(sorted, k - 1).h OR r.h <=> get(sorted, k + 1).h), r -> r.i))")).drop("sorted")
    found = again.withColumn("n_repeat_words", F.expr("aggregate(transform(again, (i, k) -> least(3, coalesce(get(again, k + 1) - i, 3))), 0L, (n, x) -> n + x)")).drop("again")
    return found.selectExpr("*", *(f"{of} AS {name}" for name, of in STATISTICS.items()))


def covers(rule: Rule) -> Column:
    covered = F.lit(True)
    for condition in rule:
        covered &= condition.column()
    return covered


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the largest information gain on poor rows, and the good rows that it leaves."""
    passed = lambda statistic: F.size(F.filter(F.lit(thresholds[statistic]), lambda t: F.col(statistic) > t))
    ranges = F.array(*map(passed, STATISTICS))
    counts = rows.select("label", F.posexplode(ranges).alias("statistic", "range")).groupBy("statistic", "range").agg(F.count_if(F.col("label") == 0).alias("poor"), F.count("*").alias("all")).collect()
    best, chosen, left = 0.0, None, 0
    for k, statistic in enumerate(STATISTICS):
        here = [r for r in counts if r.statistic == k]
        poor, total = sum(r.poor for r in here), sum(r["all"] for r in here)
        for at, threshold in enumerate(thresholds[statistic]):
            over = [r for r in here if r.range > at]
            p, n = sum(r.poor for r in over), sum(r["all"] for r in over)
            for above, p, n in ((True, p, n), (False, poor - p, total - n)):
                gain = p * (log2(p / n) - log2(poor / total)) if p >= LEAST_COVERED else 0.0
                if gain > best + 1e-9:
                    best, chosen, left = gain, Condition(statistic, above, threshold), n - p
    return chosen, left


def _grown(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    rule: Rule = []
    while len(rule) < MOST_CONDITIONS:
        condition, left = _best_condition(rows.where(covers(rule)), thresholds)
        if condition is None:
            break
        rule.append(condition)
        if not left:
            break
    return rule


def _pruned(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of the rule that tells poor rows from good ones best; none if even that covers too many good ones."""
    starts = [rule[: k + 1] for k in range(len(rule))]
    counts = rows.agg(*(F.count_if(covers(r) & (F.col("label") == of)).alias(f"n{of}_{k}") for k, r in enumerate(starts) for of in (0, 1))).first()
    worth = lambda k: (counts[f"n0_{k}"] - counts[f"n1_{k}"]) / max(counts[f"n0_{k}"] + counts[f"n1_{k}"], 1)
    best = max(range(len(starts)), key=lambda k: (worth(k), -k))
    return starts[best] if worth(best) >= 2 * LEAST_PRECISION - 1 else []


def learn(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for poor texts, in order, from the rows of ``measured`` that ``labels`` (doc_id, label: 0 poor, 1 good) name. Without poor rows there are none."""
    rows = stored(measured.join(labels, "doc_id").select("doc_id", "label", *STATISTICS), "labelled")
    steps = [k / THRESHOLDS for k in range(THRESHOLDS + 1)]
    quantiles = rows.agg(*(F.percentile_approx(s, steps, 10_000).alias(s) for s in STATISTICS)).first()
    if quantiles["words"] is None:
        return []
    thresholds = {s: [(a + b) / 2 for a, b in pairwise(sorted(set(quantiles[s])))] or [quantiles[s][0]] for s in STATISTICS}
    pruning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _grown(rows.where(~pruning), thresholds)
        rule = rule and _pruned(rows.where(pruning), rule)
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~covers(rule))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row of ``measure``; null if none does."""
    number = F.lit(None).cast("int")
    for k in reversed(range(len(rules))):
        number = F.when(covers(rules[k]), k + 1).otherwise(number)
    return number


def query_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their counts, whether a fixed rule on length and repetition fails them, and whether they are kept: no learnt rule covers them either."""
    measured = stored(measure(table(spark, root, "documents")), "measured").withColumn("base_failed", F.expr(BASE_FAILED))
    rules = learn(measured.where("NOT base_failed"), training_labels(table(spark, root, "labels"), "quality", F.lit(True)))
    judged = measured.withColumn("rule", first_rule(rules))
    return judged.selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "NOT base_failed AND rule IS NULL AS kept", "rule")
