"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to them.

The rows of a group are leaves in a fixed order; each run of FANOUT nodes has one parent, up to the group's
root, and the groups' roots are the leaves of one more tree. Leaves are dealt to blocks, each an aligned
subtree. Blocks learn what lies above them by a butterfly exchange: in each round, blocks whose numbers differ in
one digit only swap the roots of their subtrees, and each hashes their common parent itself. After the last
round every block holds the siblings on its way to the root, without a pass back down the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.steps import stored

FANOUT = 8
#: Levels of the tree inside a block: 4 levels are up to 4,096 leaves.
HEIGHT = 4
_SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of a row's values: ``-`` for null, else the value's bytes in UTF-8, a colon and the value."""
    written = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in written)), 256)


def _blocks(leaves: DataFrame, height: int) -> DataFrame:
    """Aligned blocks of FANOUT**height leaves of each tree, in order of ``place``: tree, block, blocks (of the tree), items and the nodes of each level."""
    order = ["tree", "place", "leaf", "item"]
    leaves = stored(leaves.select(order), "leaves")
    ordered = leaves.repartitionByRange("tree", "place", "leaf").sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered").withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("least"), F.count("*").alias("n"))
    parts = stored(parts.selectExpr("tree", "part", "sum(n) OVER (PARTITION BY tree ORDER BY part) - n - least AS shift", "sum(n) OVER (PARTITION BY tree) AS leaves"), "parts")
    size = FANOUT**height
    placed = ordered.join(parts, ["tree", "part"]).selectExpr("tree", f"(at + shift) div {size} AS block", f"(leaves - 1) div {size} + 1 AS blocks", "struct(at, leaf, item) AS entry")
    found = placed.groupBy("tree", "block", "blocks").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    found = found.selectExpr("tree", "block", "blocks", "entries.item AS items", "entries.leaf AS level0")
    for k in range(height):  # a tree of one block ends where one node is left
        parents = f"transform(sequence(0, (size(level{k}) - 1) div {FANOUT}), i -> sha2(array_join(slice(level{k}, i * {FANOUT} + 1, {FANOUT}), ''), 256))"
        found = found.withColumn(f"level{k + 1}", F.expr(f"CASE WHEN blocks > 1 OR size(level{k}) > 1 THEN {parents} ELSE array() END"))
    return stored(found, "blocks")


def _exchanged(blocks: DataFrame, most: int) -> DataFrame:
    """tree, block, root of the tree, and ``above``: the siblings above the block, from below. most: blocks of the largest tree.

    In a round, subtrees of ``width`` blocks become one. A subtree cut short by the end of its tree has fewer blocks than
    its siblings; these take turns in sending its root.
    """
    width = 1
    while width < most:
        run = f"block - block % {width * FANOUT}"
        start, end = f"({run} + d * {width})", f"least({run} + (d + 1) * {width}, blocks)"
        own = f"least({width}, blocks - (block - block % {width}))"
        to = f"flatten(transform(filter(sequence(0, {FANOUT - 1}), d -> {start} + block % {width} < {end}), d -> sequence({start} + block % {width}, {end} - 1, {own})))"
        sent = blocks.selectExpr("tree", "blocks", "block", "root", "above", f"explode({to}) AS to")
        met = sent.groupBy("tree", "to", "blocks").agg(
            F.array_sort(F.collect_list(F.struct("block", "root"))).alias("run"), F.max_by("above", F.col("block") == F.col("to")).alias("above"),
        )
        same = f"r.block div {width} = to div {width}"
        met = met.selectExpr("tree", "to AS block", "blocks", "above", "run.root AS roots", f"cast(array_position(transform(run, r -> {same}), true) AS int) AS own")
        sides = "struct(array_join(slice(roots, 1, own - 1), '') AS left, array_join(slice(roots, own + 1, size(roots)), '') AS right)"
        joined = f"blocks > {width}"
        blocks = met.selectExpr(
            "tree", "block", "blocks", f"CASE WHEN {joined} THEN sha2(array_join(roots, ''), 256) ELSE roots[0] END AS root",
            f"CASE WHEN {joined} THEN concat(above, array({sides})) ELSE above END AS above",
        )
        width *= FANOUT
    return blocks.select("tree", "block", "root", "above")


def _trees(leaves: DataFrame, height: int) -> DataFrame:
    """The blocks of ``leaves`` with the root of their tree and the siblings above them."""
    blocks = _blocks(leaves, height)
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    top = F.coalesce(*(F.get(f"level{k}", F.lit(0)) for k in range(height, -1, -1)))
    above = _exchanged(blocks.select("tree", "block", "blocks", top.alias("root"), F.array().cast(_SIBLINGS).alias("above")), most)
    return blocks.join(stored(above, "above"), ["tree", "block"])


def _opened(blocks: DataFrame, height: int, *others: str) -> DataFrame:
    """The items of the blocks, each with its leaf and the siblings from there to the root."""
    def sides(k: int) -> str:
        node, run = f"(p div {FANOUT**k})", f"(p div {FANOUT ** (k + 1)}) * {FANOUT}"
        left = f"array_join(slice(level{k}, {run} + 1, {node} - {run}), '')"
        right = f"array_join(slice(level{k}, {node} + 2, {run} + {FANOUT} - 1 - {node}), '')"
        return f"CASE WHEN size(level{k + 1}) > 0 THEN struct({left} AS left, {right} AS right) END"

    inside = f"filter(array({', '.join(map(sides, range(height)))}), s -> s IS NOT NULL)"
    entries = f"transform(sequence(0, size(items) - 1), p -> struct(items[p] AS item, level0[p] AS leaf, concat({inside}, above) AS siblings))"
    return blocks.selectExpr(*others, f"inline({entries})")


def prove(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Places every row in the manifest and checks what was received of it.

    ``leaves`` has a row for each row of the dataset: group, doc_id, leaf (its ``row_digest``) and received (the digest of the copy
    to check). Leaves of a group ascend by doc_id, null first, then by digest; groups ascend by name, null first.

    Returns doc_id, leaf, subroot (root of the group), root, proof_sha256 (digest of the siblings on the way to the root, from below, left
    to right), folded_root (the root as it follows from received and the siblings) and verified (it is the root). Repeated rows are leaves of their own. A null
    ``received`` isn't verified. No leaves give no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    groups = _trees(leaves.select(named.alias("tree"), F.col("doc_id").alias("place"), "leaf", F.struct("doc_id", "received").alias("item")), height)
    subroots = groups.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("leaf"), F.col("tree").alias("item"))
    tops = stored(_opened(_trees(subroots, height), height, "root AS top"), "tops").selectExpr("item AS tree", "top", "siblings")
    whole = groups.join(tops, "tree").withColumn("above", F.concat("above", "siblings")).drop("siblings")
    rows = _opened(whole, height, "root AS subroot", "top AS root")
    return rows.selectExpr(
        "item.doc_id", "leaf", "subroot", "root", "sha2(array_join(transform(siblings, s -> s.left || s.right), ''), 256) AS proof_sha256",
        "aggregate(siblings, item.received, (node, s) -> sha2(s.left || node || s.right, 256)) AS folded_root",
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
