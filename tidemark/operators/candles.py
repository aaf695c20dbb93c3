"""OHLCV candles from trades, at any exchange interval.

``candles`` is one hash aggregation with map-side combining: ``open`` and
``close`` are ``min_by``/``max_by`` over a packed single-column order key, so a
hot symbol is pre-aggregated in every input partition before the shuffle.
``multi_interval_candles`` builds the one-minute candles once and rolls them up
to all other intervals in a single further aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.order import arrival_order_key, event_order_key
from tidemark.functions.time import floor_ts, utc_month_start
from tidemark.operators.decode import KLINE_INTERVALS

CANDLE_COLUMNS = ["window_start", "symbol", "open", "high", "low", "close", "volume", "trades_count"]

_MIN = 60_000_000
_HOUR = 60 * _MIN
_DAY = 24 * _HOUR

# Interval label -> (length in microseconds, offset of the first window from the epoch).
# Fixed lengths align to 1970-01-01 00:00 UTC; weeks start on Monday, four days after
# the epoch (a Thursday).  "1M" is the calendar month and has no fixed length.
INTERVALS: dict[str, tuple[int, int]] = {
    "1m": (_MIN, 0),
    "3m": (3 * _MIN, 0),
    "5m": (5 * _MIN, 0),
    "15m": (15 * _MIN, 0),
    "30m": (30 * _MIN, 0),
    "1h": (_HOUR, 0),
    "2h": (2 * _HOUR, 0),
    "4h": (4 * _HOUR, 0),
    "6h": (6 * _HOUR, 0),
    "8h": (8 * _HOUR, 0),
    "12h": (12 * _HOUR, 0),
    "1d": (_DAY, 0),
    "3d": (3 * _DAY, 0),
    "1w": (7 * _DAY, 4 * _DAY),
}


def window_start(ts: Column, interval: str) -> Column:
    """Start of the UTC window of an exchange interval label holding ``ts``."""
    if interval == "1M":
        return utc_month_start(ts)
    step, shift = INTERVALS[interval]
    if shift == 0:
        return floor_ts(ts, step)
    shifted = F.timestamp_micros(F.unix_micros(ts) - F.lit(shift))
    return F.timestamp_micros(F.unix_micros(floor_ts(shifted, step)) + F.lit(shift))


def order_key(order: str) -> Column:
    """Packed sort key: ``event_time`` = (T, partition, offset); ``arrival`` = (broker time, partition, offset)."""
    if order == "event_time":
        return event_order_key(F.col("event_ms"), F.col("partition"), F.col("offset"))
    if order == "arrival":
        return arrival_order_key(F.col("record_ts"), F.col("partition"), F.col("offset"))
    raise ValueError(f"unknown order {order!r}")


def candle_aggregates(price: str = "price", quantity: str = "quantity_dec", key: str = "order_key") -> list[Column]:
    """The six candle aggregates over trades carrying an order key column."""
    return [
        F.min_by(price, key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
        F.try_sum(quantity).alias("volume"),
        F.count(F.lit(1)).alias("trades_count"),
    ]


def candles(
    trades: DataFrame,
    interval: str = "1m",
    order: str = "event_time",
    price: str = "price",
    quantity: str = "quantity_dec",
    streaming_window: bool = False,
) -> DataFrame:
    """OHLCV candles per symbol and window of ``interval``.

    ``trades`` is the output of :func:`tidemark.operators.decode.valid_trades`.
    Values keep the types of ``price`` and ``quantity``; the default sums exact
    decimal quantities.  With ``streaming_window`` the window is Spark's
    event-time ``window`` struct, which watermarked append-mode streams need.
    """
    keyed = trades.withColumn("order_key", order_key(order))
    if streaming_window:
        if interval not in INTERVALS:
            raise ValueError(f"interval {interval!r} has no fixed length")
        step, shift = INTERVALS[interval]
        win = F.window("event_ts", f"{step // 1_000_000} seconds", startTime=f"{shift // 1_000_000} seconds")
        grouped = keyed.groupBy(win.alias("window"), "symbol")
        out = grouped.agg(*candle_aggregates(price, quantity))
        return out.select(F.col("window.start").alias("window_start"), *CANDLE_COLUMNS[1:], "window")
    grouped = keyed.groupBy(window_start(F.col("event_ts"), interval).alias("window_start"), "symbol")
    return grouped.agg(*candle_aggregates(price, quantity)).select(*CANDLE_COLUMNS)


def as_double(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the given columns to double, keeping column order."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])


def rollup_candles(one_minute: DataFrame, intervals: list[str]) -> DataFrame:
    """Roll one-minute candles up to larger intervals in one aggregation.

    Each minute is assigned to its window of every requested interval, then all
    windows are aggregated together: ``open`` is the open of the earliest
    minute, ``close`` the close of the latest, volumes and counts add up.
    Because trade time orders first, this equals candles built directly.
    """
    assign = F.explode(
        F.array(*[F.struct(F.lit(i).alias("interval"), window_start(F.col("window_start"), i).alias("start")) for i in intervals])
    )
    exploded = one_minute.select("*", assign.alias("w"))
    return exploded.groupBy(F.col("w.interval").alias("interval"), F.col("w.start").alias("window_start"), "symbol").agg(
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        F.try_sum("volume").alias("volume"),
        F.sum("trades_count").alias("trades_count"),
    )


def multi_interval_candles(trades: DataFrame, intervals: list[str] | None = None) -> DataFrame:
    """Candles at every exchange interval from one minute to one calendar month."""
    intervals = intervals or KLINE_INTERVALS
    one_minute = candles(trades, "1m")
    return rollup_candles(one_minute, intervals).select("interval", *CANDLE_COLUMNS)


def multi_interval_candle_updates(trades: DataFrame, intervals: list[str] | None = None) -> DataFrame:
    """Candles at every interval straight from trades, in one aggregation that streams can run.

    Each trade is assigned to its window of every interval and all windows are
    aggregated together.  Unlike :func:`multi_interval_candles` this needs no
    second aggregation, so it runs as a single stateful operator in update
    mode; the per-trade fan-out costs little next to decoding the trade.
    """
    intervals = intervals or KLINE_INTERVALS
    keyed = trades.withColumn("order_key", order_key("event_time"))
    assign = F.explode(
        F.array(*[F.struct(F.lit(i).alias("interval"), window_start(F.col("event_ts"), i).alias("start")) for i in intervals])
    )
    exploded = keyed.select("symbol", "price", "quantity_dec", "order_key", assign.alias("w"))
    grouped = exploded.groupBy(F.col("w.interval").alias("interval"), F.col("w.start").alias("window_start"), "symbol")
    return grouped.agg(*candle_aggregates()).select("interval", *CANDLE_COLUMNS)
