"""Derived candles against the exchange's published candles.

Both sides are reduced to one row per (symbol, minute) before a single full
outer join on those keys.  Differences are taken in exact decimals so that a
candle that really matches compares equal at tolerance 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.order import arrival_order_key
from tidemark.functions.time import utc_date
from tidemark.operators.candles import candles
from tidemark.operators.decode import AMOUNT, closed_klines

FIELDS = ["open", "high", "low", "close", "volume"]
STATUSES = ["match", "mismatch", "missing_derived", "missing_exchange"]


def latest_closed_klines(kline_records: DataFrame, interval: str = "1m") -> DataFrame:
    """The last closed exchange candle per (``k.s``, ``k.t``), by broker time, partition, offset.

    Closed candles can be re-sent; keeping the newest stops repeats from
    multiplying rows in the join.
    """
    k = closed_klines(kline_records, interval)
    k = k.withColumn("rk", arrival_order_key(F.col("record_ts"), F.col("partition"), F.col("offset")))
    values = ["open_dec", "high_dec", "low_dec", "close_dec", "volume_dec", "trades"]
    return k.groupBy("window_start", "symbol").agg(*[F.max_by(v, "rk").alias(v) for v in values])


def reconcile_candles(trades: DataFrame, kline_records: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Per-field differences (derived minus exchange) and a status per symbol and minute.

    ``status`` is ``missing_derived`` or ``missing_exchange`` when one side is
    absent, ``match`` when every OHLC and volume difference is within
    ``tolerance``, else ``mismatch``.  ``count_diff`` is reported but never
    affects the status, since the exchange also counts trades the feed lost.
    """
    derived = candles(trades, "1m", price="price_dec", quantity="quantity_dec").select(
        "symbol",
        "window_start",
        *[F.col(f).alias(f"d_{f}") for f in FIELDS],
        F.col("trades_count").alias("d_count"),
    )
    exchange = latest_closed_klines(kline_records).select(
        "symbol",
        "window_start",
        *[F.col(f"{f}_dec").alias(f"x_{f}") for f in FIELDS],
        F.col("trades").alias("x_count"),
        F.lit(True).alias("x_present"),
    )
    derived = derived.withColumn("d_present", F.lit(True))
    # Both sides are hash-partitioned on (window_start, symbol) by their aggregations,
    # so the join reuses that partitioning instead of shuffling again.
    j = derived.join(exchange, ["window_start", "symbol"], "full_outer")
    diffs = {f: (F.col(f"d_{f}").cast(AMOUNT) - F.col(f"x_{f}").cast(AMOUNT)) for f in FIELDS}
    tol = F.lit(tolerance).cast(AMOUNT)
    within = None
    for f in FIELDS:
        c = F.coalesce(F.abs(diffs[f]) <= tol, F.lit(False))
        within = c if within is None else (within & c)
    both = F.col("d_present").isNotNull() & F.col("x_present").isNotNull()
    status = (
        F.when(F.col("d_present").isNull(), F.lit("missing_derived"))
        .when(F.col("x_present").isNull(), F.lit("missing_exchange"))
        .when(within, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "window_start",
        "symbol",
        status.alias("status"),
        *[F.when(both, diffs[f]).cast("double").alias(f"{f}_diff") for f in FIELDS],
        F.when(both, F.col("d_count") - F.col("x_count")).alias("count_diff"),
    )


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """Counts of each reconciliation status per symbol and UTC day, and the trade-count gap."""
    s = F.col("status")
    return reconciled.groupBy("symbol", utc_date(F.col("window_start")).alias("day")).agg(
        F.count(F.when(s == "match", F.lit(1))).alias("matched"),
        F.count(F.when(s == "mismatch", F.lit(1))).alias("mismatched"),
        F.count(F.when(s == "missing_derived", F.lit(1))).alias("missing_derived"),
        F.count(F.when(s == "missing_exchange", F.lit(1))).alias("missing_exchange"),
        F.sum("count_diff").alias("count_gap"),
    )
