"""As-of joins: for each row of one table, the last row of another at or before its time.

Both tables are dealt by key and slice of time and go through one sorted pass,
so the busiest key is worked on by as many tasks as it has slices.  What was last
before a slice began is carried into it: that takes one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def with_last_before(
    asks: DataFrame,
    offers: DataFrame,
    by: str,
    at: str,
    ties: list[str],
    values: list[str],
    slice_ms: int = HOUR_MS,
) -> DataFrame:
    """``asks`` with the ``values`` of the last of ``offers`` not after them.

    Rows meet where ``by`` is equal; ``at`` is the time of both sides in epoch
    ms, and ``ties`` orders offers of the same time.  Asks without an earlier
    offer get nulls.  Both tables are read twice, so give stored ones or ones
    that are cheap to compute.
    """
    part = F.floor(F.col(at) / F.lit(slice_ms)).alias("slice")
    offer, ask = F.struct(*values).alias("offer"), F.struct(*asks.columns).alias("ask")
    o = offers.select(F.col(by).alias("by"), part, F.col(at).alias("at"), F.struct(*ties).alias("tie"), offer)
    a = asks.select(F.col(by).alias("by"), part, F.col(at).alias("at"), ask)
    rows = o.unionByName(a, allowMissingColumns=True)

    order = F.when(F.col("ask").isNull(), F.struct("at", "tie"))
    earlier = Window.partitionBy("by").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("by", "slice").agg(F.max_by("offer", order).alias("offer"))
    carried = last.select("by", "slice", F.last("offer", ignorenulls=True).over(earlier).alias("offer")).where("offer IS NOT NULL")
    rows = rows.unionByName(carried, allowMissingColumns=True)

    # A carried offer has no time of its own and comes first; an offer comes before an ask of the same time.
    so_far = (
        Window.partitionBy("by", "slice")
        .orderBy(F.asc_nulls_first("at"), F.col("ask").isNotNull(), F.asc_nulls_first("tie"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    met = rows.select("ask", F.last("offer", ignorenulls=True).over(so_far).alias("offer")).where("ask IS NOT NULL")
    return met.select("ask.*", "offer.*")
