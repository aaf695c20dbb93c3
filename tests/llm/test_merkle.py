"""The manifest against a tree built in plain Python, on rows made up for these tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "id long, lang string, body string, leaf string, root string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf its siblings to the left and right, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 2 * 2
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 2])))
        nodes = [h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def _expected(rows: list[tuple], changed: set) -> dict:
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        groups[r[1]].append(r)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: _tree([_leaf(*r[:3]) for r in groups[g]]) for g in langs}
    root, tops = _tree([subtrees[g][0] for g in langs])
    out = {}
    for g, top in zip(langs, tops):
        for r, path in zip(groups[g], subtrees[g][1]):
            node = _leaf(r[0], r[1], "changed") if r[0] in changed else _leaf(*r[:3])
            for left, right in path + top:
                node = h(left + node + right)
            out[r[0]] = (_leaf(*r[:3]), subtrees[g][0], root, h("".join(a + b for a, b in path + top)), node, node == root)
    return out


@pytest.mark.parametrize("depth", [1, 2, 12])
def test_every_column_equals_a_tree_built_in_python(spark, depth):
    langs = ["en"] * 37 + ["de"] * 8 + ["é"] + [None] * 5 + [""] * 3 + ["z"] * 2
    rows = [(i * 7 % 59, g, None if i % 9 == 0 else "ü" * i, "x", None) for i, g in enumerate(langs)]
    changed = {3, 14, 40}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    body = F.when(F.col("id").isin(changed), F.lit("changed")).otherwise(F.col("body"))
    leaves = [merkle.leaf_digest(F.col("id"), F.col("lang"), b) for b in (F.col("body"), body)]
    got = merkle.audit(docs, "id", "lang", *leaves, depth=depth).collect()
    want = _expected(rows, changed)
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in got} == want
    assert {r.id for r in got if not r.verified} == changed and len(got) == len(rows)


def test_one_row_repeated_ids_and_no_rows(spark):
    leaf = merkle.leaf_digest(F.col("id"), F.col("body"))
    (one,) = merkle.audit(spark.createDataFrame([(None, None, "a", "", "")], SCHEMA), "id", "lang", leaf).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root == _leaf(None, "a") and one.proof == [] and one.verified
    same = merkle.audit(spark.createDataFrame([(1, "en", "a", "", "")] * 5 + [(None, "en", None, "", "")], SCHEMA), "id", "lang", leaf).collect()
    assert len(same) == 6 and all(r.verified for r in same)
    assert merkle.audit(spark.createDataFrame([], SCHEMA), "id", "lang", leaf).count() == 0
