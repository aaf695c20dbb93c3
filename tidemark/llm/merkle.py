"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf.  Rows of a group form a binary tree, and the groups' roots
form one more tree, whose root stands for the dataset.  Trees are cut into
subtrees of 4,096 nodes, so that no task holds more: going up, each subtree
becomes one node of the level above; going down, a subtree's nodes meet the
proof of its own node, which completes theirs.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

_NODES = "tree string, place long, digest string, total long"
_PATHS = "tree string, place long, path array<string>, top string, root string"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of several values: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], total: int, depth: int) -> list[list[str]]:
    """The nodes of a subtree of ``depth`` levels, from below; a tree of one subtree ends where one node remains."""
    levels = [digests]
    for _ in range(depth if total > 1 << depth else (total - 1).bit_length()):
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _paths(levels: list[list[str]], outer: list[str]) -> list[list[str]]:
    """Steps from every leaf of a subtree to the root: ``<`` or ``>`` and the sibling on that side, or nothing."""
    paths: list[list[str]] = [list(outer)]
    for below in levels[-2::-1]:
        wider = []
        for i in range(len(below)):
            sibling = i ^ 1
            step = "" if sibling == len(below) else "<>"[sibling > i] + below[sibling]
            wider.append([step, *paths[i // 2]])
        paths = wider
    return paths


def _fold(digest: str, path: list[str]) -> str:
    for step in path:
        digest = _hash(step[1:] + digest if step[:1] == "<" else digest + step[1:])
    return digest


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``place``, a row's position from 0 in its ``tree``, and ``total``, the rows of that tree.

    Rows are sorted in ranges; each range learns how many rows of its tree lie
    in earlier ones.  So no task needs a whole tree.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumn("at", F.monotonically_increasing_id()), name)
    task = F.shiftright("at", 33).alias("task")
    runs = ranged.groupBy("tree", task).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = ranged.withColumn("task", F.shiftright("at", 33)).join(runs, ["tree", "task"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _subtree(depth: int) -> Column:
    return F.shiftright("place", depth).alias("subtree")


def _up(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The given nodes and the roots of their subtrees, and so on until one node per tree remains."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = int(rows["total"].iloc[0])
        top = _levels(rows.sort_values("place")["digest"].tolist(), total, depth)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [top], "total": [-(-total >> depth)]})

    levels = [nodes]
    while (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        grouped = levels[-1].select("tree", "place", "digest", "total").groupBy("tree", _subtree(depth))
        levels.append(saved(grouped.applyInPandas(reduce, _NODES), "merkle-nodes"))
    return levels


def _down(levels: list[DataFrame], paths: DataFrame, until: int, depth: int) -> DataFrame:
    """Paths of the nodes of ``levels[until]`` from those of the trees' roots."""

    def extend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("place"), outer.iloc[0]
        own = _paths(_levels(nodes["digest"].tolist(), int(nodes["total"].iloc[0]), depth), list(above["path"]))
        return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "path": own, "top": above["top"], "root": above["root"]})

    for nodes in levels[-2 : until - 1 if until else None : -1]:
        left = nodes.select("tree", "place", "digest", "total").groupBy("tree", _subtree(depth))
        paths = saved(left.cogroup(paths.groupBy("tree", "place")).applyInPandas(extend, _PATHS), "merkle-paths")
    return paths


def _checked(nodes: pd.DataFrame, outer: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Finish the leaves of one subtree: their proofs, and the roots that the received leaves lead to."""
    nodes, above = nodes.sort_values("place"), outer.iloc[0]
    paths = _paths(_levels(nodes["digest"].tolist(), int(nodes["total"].iloc[0]), depth), list(above["path"]))
    folded = [_fold(r, p) for r, p in zip(nodes["received"], paths)]
    return pd.DataFrame({
        "id": nodes["id"], "leaf": nodes["digest"], "subroot": above["top"], "root": above["root"], "proof": paths,
        "proof_sha256": [_hash("".join(s[1:] for s in p)) for p in paths], "folded_root": folded, "verified": [f == above["root"] for f in folded],
    })


def audit(rows: DataFrame, id: str, group: str, leaf: Column, received: Column | None = None, depth: int = 12) -> DataFrame:
    """Build the manifest of ``rows`` and check what was received against it.

    ``leaf`` is the digest of a row (see :func:`leaf_digest`), ``received`` that
    of the copy to check, by default the row itself.  Leaves are ordered by
    ``id`` within ``group``, groups by their UTF-8 bytes, null first.  Returns per
    row ``id``, ``leaf``, ``subroot`` (the group's root), ``root`` (the dataset's),
    ``proof`` (steps to the root: ``<`` or ``>`` and the sibling on that side;
    empty where a node has none), ``proof_sha256`` (of the siblings),
    ``folded_root`` (where the received leaf leads by that proof) and
    ``verified`` (whether that is the root).  A task holds ``2**depth`` leaves.

    Rows with a null id come first, rows with equal ids are ordered by their
    leaves, and an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id).alias("id"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    placed = _numbered(leaves, ["id", "digest", "received"], "merkle-leaves")
    groups = _up(placed, depth)
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("digest"))
    dataset = _up(saved(_numbered(tops, ["group"], "merkle-groups"), "merkle-groups"), depth)
    start = dataset[-1].select("tree", "place", F.array().cast("array<string>").alias("path"), F.lit("").alias("top"), F.col("digest").alias("root"))
    found = _down(dataset, start, 0, depth).select("place", "path", "root").join(dataset[0].select("place", "group", "digest"), "place")
    paths = _down(groups, found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("top"), "root"), 1, depth)
    key_type = rows.schema[id].dataType.simpleString()
    result = f"id {key_type}, leaf string, subroot string, root string, proof array<string>, proof_sha256 string, folded_root string, verified boolean"
    together = placed.groupBy("tree", _subtree(depth)).cogroup(paths.groupBy("tree", "place"))
    return together.applyInPandas(lambda nodes, outer: _checked(nodes, outer, depth), result)
