"""The manifest's proofs against a plain Merkle tree in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from keyloom.llm import manifest

SCHEMA = "group string, doc_id long, leaf string, received string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings (left, right) level by level."""
    found = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    found[leaf].append((nodes[run.start : i], nodes[i + 1 : run.stop]))
        nodes, under = [digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], found


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2], r[3] or "")):
        groups.setdefault(row[0], []).append(row)
    trees = [proofs([r[2] for r in members]) for members in groups.values()]
    root, above = proofs([subroot for subroot, _ in trees])
    out = []
    for members, (subroot, inside), upper in zip(groups.values(), trees, above):
        for (_, doc_id, leaf, received), siblings in zip(members, inside):
            node = received
            for left, right in siblings + upper:
                node = node and digest(*left, node, *right)
            proof = digest(*(x for left, right in siblings + upper for x in left + right))
            out.append((doc_id, leaf, subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, height):
    # A group of 601 rows (its last subtrees are cut short), one of 65, a lone row, rows without group or doc_id, repeated rows.
    rows = [("en", i, digest(str(i)), digest(str(i if i % 5 else -i))) for i in range(601)] + [("é", i, digest(str(i)), digest(str(i))) for i in range(65)]
    rows += [("z", 1, digest("z"), None), (None, 7, digest("7"), digest("7")), (None, None, digest("n"), digest("n"))] + [("", 3, digest("3"), digest("3"))] * 9
    got = manifest.prove(spark.createDataFrame(rows, SCHEMA).repartition(5), height).collect()
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)


def test_one_group_and_none(spark):
    one = spark.createDataFrame([("en", 1, digest("a"), digest("a"))], SCHEMA)
    row = manifest.prove(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest("")
    assert manifest.prove(one.limit(0)).count() == 0


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(12, None, "é|", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == digest("2:12", "-", "3:é|", "0:")
