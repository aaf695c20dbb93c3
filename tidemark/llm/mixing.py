"""Mixing sources to target weights by subset-sum budget fitting.

Every source has a word budget.  Whole repeats of the source come first; the
rest of the budget is a subset-sum problem over document lengths.  Documents
are counted by exact length, a proportional share of every length is taken, and
a bounded-knapsack program over the lengths fits the small remainder.  Which
documents of a length are taken is decided by a seeded order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name, join_on, saved
from tidemark.llm.words import utf8


def word_counts(texts: list[bytes]) -> np.ndarray:
    """Number of runs of non-white-space bytes in every text."""
    return np.array([len(t.split()) for t in texts], np.int64)


def with_sizes(docs: DataFrame, text_column: str, size: str) -> DataFrame:
    """``docs`` without its text and with the number of words of it."""
    kept = [c for c in docs.columns if c != text_column]
    schema = docs.select(*kept).schema.add(size, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = [b.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(word_counts(utf8(b.column(text_column))))], [*kept, size])

    return docs.select(*kept, text_column).mapInArrow(count, schema)


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...], repeats: int) -> dict[str | None, float]:
    """The word budget of every source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total of all sizes by them.  No budget exceeds ``repeats`` times its
    source; what is cut goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    open_, left = set(order), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return target


SPARE = 1 << 16
SUMS = 1 << 22


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words fit ``budget`` best.

    Takes the same share of every length, rounded down, then more documents from
    the longest length on until about ``SPARE`` words are left, and fits those
    exactly with a bounded knapsack; if no subset has that sum, the nearest
    smaller one is taken.  A budget that this misses is left to a knapsack alone:
    always if it has at most ``SPARE`` words, and beyond if the documents are few
    enough to list all sums they can make (any 21 are).  Of more documents, all of
    them long, the sum taken may not be the nearest.
    """
    total = int((lengths * counts).sum())
    if budget >= total or budget <= 0:
        return counts.copy() if budget > 0 else np.zeros_like(counts)
    taken = _fit(lengths, counts, budget, np.array([int(c) * budget // total for c in counts], np.int64))
    if budget > int((taken * lengths).sum()) and budget <= SPARE:
        return _fit(lengths, counts, budget, np.zeros_like(counts))
    few = _fit_few(lengths, counts, budget) if budget > int((taken * lengths).sum()) else None
    return taken if few is None else few


def _fit_few(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray | None:
    """What makes the largest sum within the budget, or None if there are more than ``SUMS`` sums to list."""
    sums, listed = [np.zeros(1, np.int64)], 1
    for length, n in zip(lengths.tolist(), counts.tolist()):
        n = min(n, budget // length) if length else 0
        listed += len(sums[-1]) * (n + 1)
        if listed > SUMS:
            return None
        more = np.unique(np.add.outer(sums[-1], length * np.arange(n + 1)))
        sums.append(more[more <= budget])
    taken, at = np.zeros_like(counts), int(sums[-1][-1])
    for i in reversed(range(len(lengths))):
        before = at - int(lengths[i]) * np.arange(int(counts[i]) + 1 if lengths[i] else 1)
        taken[i] = np.flatnonzero(np.isin(before, sums[i]))[0]
        at = int(before[taken[i]])
    return taken


def _fit(lengths: np.ndarray, counts: np.ndarray, budget: int, taken: np.ndarray) -> np.ndarray:
    """Add to what is taken until the budget is met or no subset comes nearer."""
    left = budget - int((taken * lengths).sum())
    order = [i for i in np.argsort(-lengths) if lengths[i] > 0]
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - SPARE) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # reached[w]: which length was added last to make the sum w, -1 if none makes it.
    reached = np.full(left + 1, -1, np.int64)
    reached[0] = len(lengths)
    for i in reversed(order):
        size = int(lengths[i])
        free, step = min(int(counts[i] - taken[i]), left // size), 1
        while free > 0 and reached[left] < 0:
            step = min(step, free)
            jump = step * size
            new = np.flatnonzero((reached[jump:] < 0) & (reached[: left + 1 - jump] >= 0)) + jump
            reached[new] = i + (len(lengths) + 1) * step
            free, step = free - step, step * 2
        if reached[left] >= 0:
            break
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at > 0:
        step, i = divmod(int(reached[at]), len(lengths) + 1)
        taken[i] += step
        at -= step * int(lengths[i])
    return taken


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How often each document enters a mix whose sources meet their target weights.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (the budget of its source, see ``source_targets``), copies (0 to
    ``repeats``) and taken (copies times size).  The words taken from a source
    are its target rounded to whole words, or the nearest smaller sum that its
    documents can make.  The same input and seed give the same mix.

    A null text has no words; a null source is a source of its own, a null id an
    id like any other.  Equal rows are taken or left on their own.  The sums per
    source, one row each, go to the driver, which computes the targets.  An
    empty table gives an empty mix.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), F.col(text_column).cast("string").alias("text"))
    sized = saved(with_sizes(plain, "text", "size"), "mix-sizes")
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights, repeats)
    budgets = spark.createDataFrame([(s, int(n), targets[s]) for s, n in sizes.items()], "source string, source_size long, target double")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size").reset_index(drop=True)
        total = int((rows["size"] * rows["n"]).sum())
        target = round(targets[None if pd.isna(rows["source"].iloc[0]) else rows["source"].iloc[0]])
        whole = min(repeats, target // total) if total else 0
        more = fit_lengths(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), target - whole * total if whole < repeats else 0)
        return rows[["source", "size"]].assign(whole=whole, more=more)

    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    plans = lengths.groupBy("source").applyInPandas(plan, "source string, size long, whole long, more long")
    ranked = numbered(sized.withColumn("order", F.xxhash64("doc_id", F.lit(seed))), ["source", "size"], ["order", "doc_id"])
    picked = join_on(join_on(ranked, plans, ["source", "size"]), F.broadcast(budgets), ["source"])
    copies = F.col("whole") + (F.col("position") < F.col("more")).cast("long")
    return picked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their position from 0 within their group, in the given order.

    One global sort deals the rows evenly, however large a group is; a row's
    position is that within its partition plus the group's rows in earlier
    partitions.
    """
    placed = rows.orderBy(*group, *order).withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    placed = saved(placed, "numbered")
    parts = placed.groupBy(*group, "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    joined = join_on(placed, parts, [*group, "part"])
    return joined.select(*rows.columns, (F.col("at") + F.col("shift")).alias("position"))


def repeated(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: each as often as its copies say, with the same columns.

    Rows that share an id share the largest number of copies among them.
    """
    copies, key = free_name(docs, "copies"), free_name(docs, "mixed_id")
    times = mixed.where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").cast("int").alias(copies))
    joined = docs.join(times, F.col(id_column).eqNullSafe(F.col(key)))
    return joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
