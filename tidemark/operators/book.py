"""The order book as it stands, from a stream of changes to its price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators.decode import ENV, envelopes

LEVEL = ["symbol", "side", "price"]
BOOK_COLUMNS = ["symbol", "side", "rank", "price", "quantity", "update_id"]


def level_changes(records: DataFrame, feed: str = "depth@100ms") -> DataFrame:
    """One row per changed price level with a numeric price and quantity, and what orders it.

    ``change`` starts with the exchange's update id, so that a resent or late
    message never undoes a newer one.
    """
    e = envelopes(records, update_id=J.integer(ENV, "$.data.u"))
    e = e.where((F.col("feed") == feed) & F.col("symbol").isNotNull() & F.col("update_id").isNotNull())
    sides = [F.struct(F.lit(side).alias("side"), J.array_entries(ENV, path).alias("entries")) for side, path in (("bid", "$.data.b"), ("ask", "$.data.a"))]
    e = e.select("symbol", "update_id", "timestamp", "partition", "offset", F.inline(F.array(*sides)))
    e = e.select("*", F.posexplode("entries").alias("position", "entry"))
    levels = e.select(
        "symbol", "side",
        J.number(F.col("entry"), "$[0]").alias("price"),
        J.number(F.col("entry"), "$[1]").alias("quantity"),
        F.struct("update_id", "timestamp", "partition", "offset", "position").alias("change"),
    )
    return levels.where("price IS NOT NULL AND quantity IS NOT NULL")


def last_changes(levels: DataFrame) -> DataFrame:
    """The last change of every price level; as a stream, it is kept in state and given again when it changes.

    Removed levels stay known with quantity 0.  Without them, an old message that
    arrives late would bring its level back.
    """
    newest = levels.groupBy(*LEVEL).agg(F.max(F.struct("change", "quantity")).alias("last"))
    return newest.select(*LEVEL, "last.quantity", F.col("last.change.update_id").alias("update_id"))


def standing_book(changes: DataFrame) -> DataFrame:
    """The levels that stand, ranked from the best price: the highest bid and the lowest ask."""
    better = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    rank = F.row_number().over(Window.partitionBy("symbol", "side").orderBy(better)).alias("rank")
    return changes.where("quantity != 0").select("symbol", "side", rank, "price", "quantity", "update_id")
