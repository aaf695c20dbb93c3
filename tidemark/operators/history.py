"""The best one-minute candle history: exchange candles, own candles where those are missing, quiet minutes filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.order import arrival_order_key, event_order_key
from tidemark.functions.time import floor_ts, interval_us, ms_to_ts
from tidemark.operators.decode import ENV, envelopes

HISTORY_COLUMNS = ["window_start", "symbol", "open", "high", "low", "close", "volume", "source"]
_VALUES = HISTORY_COLUMNS[2:7]
_MINUTE_US = 60_000_000


def exchange_minutes(kline_records: DataFrame) -> DataFrame:
    """The last complete closed one-minute candle of every symbol and minute."""
    k = envelopes(
        kline_records,
        s=J.text(ENV, "$.data.k.s"),
        start=ms_to_ts(J.integer(ENV, "$.data.k.t")),
        closed=J.boolean(ENV, "$.data.k.x") & (J.text(ENV, "$.data.k.i") == "1m"),
        **{name: J.number(ENV, f"$.data.k.{member}") for name, member in zip(_VALUES, "ohlcv")},
    )
    k = k.where("closed AND s IS NOT NULL AND start IS NOT NULL").where(F.greatest(*[F.col(c).isNull() for c in _VALUES]) == F.lit(False))
    key = arrival_order_key(F.col("timestamp"), F.col("partition"), F.col("offset"))
    minute = floor_ts(F.col("start"), _MINUTE_US).alias("window_start")
    return k.groupBy(minute, F.col("s").alias("symbol")).agg(*[F.max_by(c, key).alias(c) for c in _VALUES])


def first_arrivals(trades: DataFrame) -> DataFrame:
    """Each aggregate trade once, as it first arrived; trades without a whole id are left out."""
    key = arrival_order_key(F.col("record_ts"), F.col("partition"), F.col("offset"))
    known = trades.where("agg_id IS NOT NULL")
    return known.groupBy("symbol", "agg_id").agg(*[F.min_by(c, key).alias(c) for c in ("event_ms", "price", "quantity_dec")])


def own_minutes(trades: DataFrame) -> DataFrame:
    """One-minute candles of trades that count once however often they were sent."""
    key = event_order_key(F.col("event_ms"), F.lit(0), F.col("agg_id"))
    minute = floor_ts(F.timestamp_millis("event_ms"), _MINUTE_US).alias("window_start")
    return first_arrivals(trades).groupBy(minute, "symbol").agg(
        F.min_by("price", key).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", key).alias("close"), F.try_sum("quantity_dec").cast("double").alias("volume"),
    )


def with_quiet_minutes(candles: DataFrame, max_fill: str = "1 day") -> DataFrame:
    """Add a candle without volume at the preceding close for each minute without one.

    Silences in which the next candle starts more than ``max_fill`` after the one
    before stay empty.  A symbol has at most 1,440 candles a day, so its
    candles fit one sorted pass.
    """
    after = F.lead("window_start").over(Window.partitionBy("symbol").orderBy("window_start"))
    step = (F.unix_micros("next") - F.unix_micros("window_start")) / _MINUTE_US
    near = F.coalesce(step <= interval_us(max_fill) / _MINUTE_US, F.lit(False))
    steps = F.sequence(F.lit(0), F.when(near, step.cast("int") - 1).otherwise(0))
    rows = candles.withColumn("next", after).withColumn("i", F.explode(steps))
    quiet = F.col("i") > 0
    return rows.select(
        F.timestamp_micros(F.unix_micros("window_start") + F.col("i").cast("bigint") * _MINUTE_US).alias("window_start"),
        "symbol",
        *[F.when(quiet, F.col("close")).otherwise(F.col(c)).alias(c) for c in _VALUES[:4]],
        F.when(quiet, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(quiet, F.lit("filled")).otherwise(F.col("source")).alias("source"),
    )


def candle_history(trades: DataFrame, kline_records: DataFrame, max_fill: str = "1 day") -> DataFrame:
    """One row per symbol and minute: the exchange's candle, else our own, else one filled in."""
    exchange = exchange_minutes(kline_records).withColumn("x", F.struct(*_VALUES, F.lit("exchange").alias("source"))).select("window_start", "symbol", "x")
    own = own_minutes(trades).withColumn("o", F.struct(*_VALUES, F.lit("own").alias("source"))).select("window_start", "symbol", "o")
    best = exchange.join(own, ["window_start", "symbol"], "full_outer").select("window_start", "symbol", F.coalesce("x", "o").alias("c"))
    return with_quiet_minutes(best.select("window_start", "symbol", "c.*"), max_fill)
