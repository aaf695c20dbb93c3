"""Streams that build on other streams: clean trades, hours from minutes, and verdicts on candles."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.order import arrival_order_key
from tidemark.functions.time import floor_ts
from tidemark.operators import decode as D
from tidemark.operators.candles import CANDLE_COLUMNS, candles
from tidemark.operators.reconcile import FIELDS
from tidemark.sources import sinks as S
from tidemark.streaming.jobs import state_partitions
from tidemark.streaming.runner import run_until_caught_up, use_rocksdb_state

_HOUR_US = 3_600_000_000
HOUR_COLUMNS = ["window_start", "symbol", "open", "high", "low", "close", "volume", "active_minutes", "volatility"]


def clean_trades(records: DataFrame, max_delay: str = "10 minutes") -> DataFrame:
    """Aggregate trades, each once although producers resend them.

    Copies share symbol and trade id.  A trade is remembered until the stream has
    moved ``max_delay`` of broker time past it, so state stays bounded; a copy
    that comes later than that counts as a new trade.
    """
    trades = D.valid_trades(records).where("agg_id IS NOT NULL").withWatermark("record_ts", max_delay)
    once = trades.dropDuplicatesWithinWatermark(["symbol", "agg_id"])
    return once.select("symbol", F.col("agg_id").alias("trade_id"), "event_ts", "price", "quantity", "is_buyer_maker")


def hours_from_minutes(minutes: DataFrame) -> DataFrame:
    """Hourly candles with the number of active minutes and the volatility between their closes.

    ``volatility`` is the root of the summed squared log returns from one active
    minute to the next within the hour: 0 for a single minute, null if a close isn't
    above 0.  An hour has at most sixty minutes.
    """
    hour = floor_ts(F.col("window_start"), _HOUR_US)
    before = F.lag("close").over(Window.partitionBy("hour", "symbol").orderBy("window_start"))
    m = minutes.withColumn("hour", hour).withColumn("before", before)
    change = F.when((F.col("close") > 0) & (F.col("before") > 0), F.log(F.col("close") / F.col("before")))
    squares = F.coalesce(F.sum(F.pow(change, F.lit(2))), F.lit(0.0))
    positive = F.min("close") > 0
    hours = m.groupBy("hour", "symbol").agg(
        F.min_by("open", "window_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"), F.try_sum("volume").cast("double").alias("volume"), F.count(F.lit(1)).alias("active_minutes"),
        F.when((F.count(F.lit(1)) == 1) | positive, F.sqrt(squares)).alias("volatility"),
    )
    return hours.withColumnRenamed("hour", "window_start").select(*HOUR_COLUMNS)


def run_hours(records: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Keep one-minute candles and the hours built from them current in ``store``.

    A micro-batch writes the minutes that it changed, then builds their hours
    again from all their minutes.  Both go to folders named by the batch, so a
    batch that is run again replaces what it wrote.
    """
    spark = records.sparkSession
    use_rocksdb_state(spark)
    minutes, hours = os.path.join(store, "minutes"), os.path.join(store, "hours")
    keys = ["window_start", "symbol"]

    def write(batch: DataFrame, batch_id: int) -> None:
        S.write_batch_version(batch, batch_id, minutes)
        s = batch.sparkSession
        stored = s.read.parquet(minutes).where(F.col("batch_id") <= batch_id)
        hour = floor_ts(F.col("window_start"), _HOUR_US).alias("hour")
        changed = stored.where(F.col("batch_id") == batch_id).select(hour, "symbol").distinct()
        touched = stored.withColumn("hour", floor_ts(F.col("window_start"), _HOUR_US)).join(changed, ["hour", "symbol"], "left_semi")
        newest = touched.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in CANDLE_COLUMNS[2:]])
        S.write_batch_version(hours_from_minutes(newest), batch_id, hours)

    stream = candles(D.valid_trades(records), "1m", streaming_window=True).drop("window")
    writer = stream.writeStream.outputMode("update").foreachBatch(write)
    return run_until_caught_up(writer, checkpoint, state_partitions=state_partitions(spark))


def final_verdicts(trade_records: DataFrame, kline_records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """One final comparison of our one-minute candle with the exchange's per symbol and minute.

    Both topics are aggregated per minute and joined.  A minute is settled when
    both topics are ``delay`` past its end; its verdict then appears once and its
    state is dropped.  Records that come later are ignored.
    """
    trades = D.valid_trades(trade_records).withWatermark("event_ts", delay)
    own = candles(trades, "1m", price="price_dec", quantity="quantity_dec", streaming_window=True)
    own = own.select("window", "symbol", F.struct(*[F.col(c) for c in FIELDS]).alias("own"))

    # A candle without a symbol or a start time has no minute to be compared in.
    closed = D.closed_klines(kline_records).where("symbol != '' AND window_start != timestamp_seconds(0)").withWatermark("window_start", delay)
    key = arrival_order_key(F.col("record_ts"), F.col("partition"), F.col("offset"))
    exchange = closed.groupBy(F.window("window_start", "1 minute").alias("window"), "symbol").agg(*[F.max_by(f"{c}_dec", key).alias(c) for c in FIELDS])
    exchange = exchange.select("window", "symbol", F.struct(*[F.col(c) for c in FIELDS]).alias("exchange"))

    joined = own.join(exchange, ["window", "symbol"], "full_outer")
    equal = None
    for c in FIELDS:
        same: Column = F.col(f"own.{c}") == F.col(f"exchange.{c}")
        equal = same if equal is None else equal & same
    status = (
        F.when(F.col("own").isNull(), "missing_derived").when(F.col("exchange").isNull(), "missing_exchange").when(equal, "match").otherwise("mismatch")
    )
    sides = [F.col(f"{side}.{c}").cast("double").alias(f"{name}_{c}") for side, name in (("own", "derived"), ("exchange", "exchange")) for c in FIELDS]
    return joined.select(F.col("window.start").alias("window_start"), "symbol", status.alias("status"), *sides)
