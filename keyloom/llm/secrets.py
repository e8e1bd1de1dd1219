"""Secrets in texts: an inverted index of trigrams picks the texts that each rule's pattern has to scan.

Every pattern gives a Boolean query: alternatives, each a set of trigrams that a match cannot do without.
The index has a posting (trigram, document) for the trigrams that some query names. Postings are intersected
per alternative, and patterns run only over the candidates that remain. A rule whose pattern
has no mandatory trigram scans every text. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.steps import stored, table

#: Rows up to which candidates are broadcast: about 50 bytes each.
BROADCAST_ROWS = 2_000_000
#: Strings that a part of a pattern may stand for before it counts as unknown.
STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats that issuers of credentials document.
RULES = BASE + (
    # Up to its last line; of a key cut short, what looks like one.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\S]{0,20000}?-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/=\s]*)"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case, one of which every match has in full; none if any text may match."""
    parser = re._parser
    queries: list[list[frozenset[str]]] = []

    def flush(strings: set[str]) -> None:
        found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in found:
            queries.append([x for x in found if not any(y < x for y in found)])

    def strings_of(node: tuple) -> set[str] | None:
        """All strings that a node can match, None if unknown or too many."""
        op, value = str(node[0]), node[1]
        if op == "LITERAL":
            return {chr(value).lower()}
        if op == "IN" and all(str(o) in ("LITERAL", "RANGE") for o, _ in value):
            found = {chr(c).lower() for o, v in value for c in ([v] if str(o) == "LITERAL" else range(v[0], v[1] + 1))}
            return found if len(found) <= 6 else None
        if op == "SUBPATTERN":
            return joined(value[-1])
        if op == "BRANCH":
            parts = [joined(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if op == "MAX_REPEAT" and value[1] <= 2:
            part = joined(value[2])
            return None if part is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(part, repeat=n)}
        return None

    def joined(nodes: list) -> set[str] | None:
        known = {""}
        for node in nodes:
            part = strings_of(node)
            known = None if part is None or known is None or len(known) * len(part) > STRINGS else {a + b for a in known for b in part}
        return known

    known = {""}
    for node in parser.parse(pattern):
        part = strings_of(node)
        if part is None or len(known) * len(part) > STRINGS:
            flush(known)
            known = {""} if part is None else part
        else:
            known = {a + b for a in known for b in part}
    flush(known)
    return min(queries, key=len, default=[])  # the part of the pattern with the fewest alternatives; others would only add to it


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and kinds, the indexed rules that can match it: alternatives of which the document has all trigrams."""
    terms = [(r.kind, n, t, len(x)) for r in rules for n, x in enumerate(trigram_query(r.pattern)) for t in sorted(x)]
    vocabulary = F.array(*(F.lit(t) for t in sorted({t for _, _, t, _ in terms})))
    present = F.transform(F.array(F.lower("text")), lambda folded: F.filter(vocabulary, lambda t: F.contains(folded, t)))[0]
    postings = documents.select("doc_id", F.explode(present).alias("trigram"))
    terms = F.broadcast(documents.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int"))
    met = postings.distinct().join(terms, "trigram").groupBy("doc_id", "kind", "alternative", "needed").count().where("count = needed")
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans(rule: Rule) -> Column:
    """start, end and kind of the rule's matches in the column text, left to right; end exclusive, in characters.

    The text between matches and the matches themselves give the positions.
    """
    every = lambda group: F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group))
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("between"), every(0).alias("match"), every(rule.group).alias("measured"))
    parts = F.filter(parts, lambda p: p["match"].isNotNull())
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,counts:boolean>>")

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.char_length(part["between"])
        end = start + F.char_length(part["match"])
        found = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), (F.char_length(part["measured"]) >= rule.least).alias("counts"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(found)).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add)["found"]
    return F.transform(F.filter(found, lambda x: x["counts"]), lambda x: F.struct(x["start"], x["end"], x["kind"]))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` with ``secrets``: start, end and kind of every match, by start, then in the order of the rules.

    A null or empty text has none. Spans of different rules may overlap. Columns named secrets, kinds and candidate are dropped. Repeated rows get theirs each.
    """
    rows = documents.drop("secrets", "kinds", "candidate")
    found = stored(candidates(rows.select("doc_id", "text"), rules), "candidates")
    if found.count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    lists = []
    for rule in rules:
        asked = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        lists.append(F.when(asked & F.col("text").rlike(rule.pattern), spans(rule)).otherwise(none))
    order = F.create_map(*(F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)))
    ordered = F.array_sort(F.transform(F.concat(*lists), lambda s: F.struct(s["start"], order[s["kind"]].alias("rule"), s["end"], s["kind"])))
    # Rows without a doc_id are candidates for what any of them can hold; the patterns decide.
    found = found.withColumnRenamed("doc_id", "candidate")
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left").select(*rows.columns, F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("secrets"))


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of ``find_secrets`` with every secret in ``text`` replaced by ``mark``, and without the column secrets."""

    def cut(so_far: Column, s: Column) -> Column:
        new = s["start"] >= so_far["at"]
        text = F.when(new, F.concat(so_far["text"], F.substring("text", so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mark))).otherwise(so_far["text"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), text.alias("text"))

    def rest(so_far: Column) -> Column:
        return F.concat(so_far["text"], F.substring("text", so_far["at"] + 1, F.char_length("text")))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, rest)
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")


def query_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number, positions and digest of the secrets of every document."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(number(r.kind) for r in BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
