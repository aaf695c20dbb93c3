"""Unusually large trades: fixed thresholds, per-window volume, per-symbol tails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.candles import window_start
from tidemark.operators.joins import join_small

WHALE_COLUMNS = ["partition", "offset", "symbol", "event_ts", "price", "quantity", "notional"]


def with_notional(trades: DataFrame) -> DataFrame:
    """Add ``notional`` = price times quantity (as double, like the inputs)."""
    return trades.withColumn("notional", F.col("price") * F.col("quantity"))


def whale_condition(min_notional: float | None = 10_000.0, min_quantity: float | None = None):
    """Inclusive threshold on notional or quantity; ``None`` disables a side."""
    cond = F.lit(False)
    if min_notional is not None:
        cond = cond | (F.col("notional") >= F.lit(float(min_notional)))
    if min_quantity is not None:
        cond = cond | (F.col("quantity") >= F.lit(float(min_quantity)))
    return cond


def whale_trades(trades: DataFrame, min_notional: float | None = 10_000.0, min_quantity: float | None = None) -> DataFrame:
    """Trades at or above a notional or a quantity threshold."""
    return with_notional(trades).filter(whale_condition(min_notional, min_quantity))


def whale_volume(trades: DataFrame, interval: str = "1m", min_notional: float = 10_000.0) -> DataFrame:
    """Quantity, notional and count of whale trades per window and symbol."""
    whales = whale_trades(trades, min_notional)
    return whales.groupBy(window_start(F.col("event_ts"), interval).alias("window_start"), "symbol").agg(
        F.try_sum("quantity_dec").cast("double").alias("whale_volume"),
        F.sum("notional").alias("whale_notional"),
        F.count(F.lit(1)).alias("whale_trades"),
    )


def whale_share_per_candle(trades: DataFrame, min_notional: float = 10_000.0) -> DataFrame:
    """Per one-minute candle: total volume and the part of it from whale trades."""
    t = with_notional(trades).withColumn("is_whale", F.col("notional") >= F.lit(float(min_notional)))
    zero = F.lit(0).cast(t.schema["quantity_dec"].dataType)
    agg = t.groupBy(window_start(F.col("event_ts"), "1m").alias("window_start"), "symbol").agg(
        F.try_sum("quantity_dec").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.try_sum(F.when(F.col("is_whale"), F.col("quantity_dec"))), zero).alias("whale_volume"),
        F.count(F.when(F.col("is_whale"), F.lit(1))).alias("whale_trades"),
    )
    return agg.select(
        "window_start",
        "symbol",
        F.col("volume").cast("double").alias("volume"),
        "trades",
        F.col("whale_volume").cast("double").alias("whale_volume"),
        "whale_trades",
        F.when(F.col("volume") != 0, F.col("whale_volume").cast("double") / F.col("volume").cast("double")).alias("whale_share"),
    )


def notional_quantiles(trades: DataFrame, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """Exact trade count and approximate notional quantiles per symbol.

    ``percentile_approx`` merges per-partition sketches, so a symbol with a
    third of all trades is summarised in parallel and never gathered in one
    task.  Its rank error is at most ``n / accuracy``.
    """
    t = with_notional(trades)
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("notional", quantiles, accuracy).alias("q"),
    )


def adaptive_whale_trades(trades: DataFrame, quantile: float = 0.999, accuracy: int = 10_000) -> DataFrame:
    """Trades at or above their own symbol's approximate ``quantile`` of notional.

    Thresholds are one row per symbol; they are joined back to the trades
    through :func:`join_small`, which broadcasts them only after checking
    their size.
    """
    t = with_notional(trades)
    thresholds = t.groupBy("symbol").agg(F.percentile_approx("notional", quantile, accuracy).alias("threshold"))
    joined = join_small(t, thresholds, ["symbol"])
    return joined.filter(F.col("notional") >= F.col("threshold")).select(*WHALE_COLUMNS, "threshold")
