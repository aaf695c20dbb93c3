"""Aggregate trades that never arrived, found as gaps in each symbol's trade ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ms_to_ts
from tidemark.operators.decode import trade_messages


def missing_ids(records: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Unbroken ranges of aggregate trade ids between two that arrived, per symbol.

    Ids rise by one per symbol.  They are compared within blocks of ``block``
    ids, so a busy symbol is spread over many tasks; the first and last id of
    every block then meet their neighbours in the blocks around them, which makes
    a gap across a border one range.  ``before_ts`` and ``after_ts`` are the trade
    times around the range, the earliest where an id arrived more than once.
    """
    found = trade_messages(records, ("aggTrade",)).where("symbol IS NOT NULL AND agg_id IS NOT NULL")
    found = found.select("symbol", F.floor(F.col("agg_id") / block).alias("block"), "agg_id", F.col("t_text").try_cast("bigint").alias("t_ms"))
    ids = found.groupBy("symbol", "block", "agg_id").agg(F.min("t_ms").alias("t_ms"))

    in_block = Window.partitionBy("symbol", "block").orderBy("agg_id")
    row = F.struct("agg_id", "t_ms")
    ids = ids.select("*", F.lag("agg_id").over(in_block).alias("previous"), F.lead(row).over(in_block).alias("next"))
    border = F.col("previous").isNull() | F.col("next").isNull()
    edges = ids.where(border | (F.col("next.agg_id") > F.col("agg_id") + 1))

    # Only borders are compared across blocks; gaps inside a block stay in a partition of their own.
    across = Window.partitionBy("symbol", F.when(~border, F.col("block"))).orderBy("agg_id")
    edges = edges.select("symbol", "agg_id", "t_ms", F.coalesce("next", F.lead(row).over(across)).alias("next"))
    first, last = F.col("agg_id") + 1, F.col("next.agg_id") - 1
    return edges.where(first <= last).select(
        "symbol",
        first.alias("first_missing_id"),
        last.alias("last_missing_id"),
        (last - first + 1).alias("missing"),
        ms_to_ts(F.col("t_ms")).alias("before_ts"),
        ms_to_ts(F.col("next.t_ms")).alias("after_ts"),
    )
