"""Feed health and data quality: quarantine, duplicates, clocks, gaps, laws.

Everything here is an aggregation with map-side combining or a narrow filter.
Where an order within a symbol matters (silences between messages), the work is
first cut into time buckets so that a symbol carrying a third of all records is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.order import arrival_order_key
from tidemark.functions.time import floor_ts, ms_to_ts
from tidemark.operators.decode import ENV, envelopes, trade_messages

# Candle laws checked on the exchange's closed candles, in reporting order.
KLINE_LAWS = ["open_range", "close_range", "negative_volume", "bad_window", "negative_trades"]


def trade_quarantine_reason() -> Column:
    """First reason a parsed trade-topic record cannot become a trade, else null.

    Checked in order: ``null_value``, ``not_json`` (not a JSON object),
    ``no_stream``, ``other_feed`` (neither aggTrade nor trade), ``no_symbol``,
    ``bad_time`` (``T`` not an integer), ``bad_price``, ``bad_quantity`` (not a
    finite number).
    """
    checks = [
        ("null_value", F.col("value").isNull()),
        ("not_json", ~F.col("is_envelope")),
        ("no_stream", F.col("stream").isNull()),
        ("other_feed", ~F.coalesce(F.col("feed").isin("aggTrade", "trade"), F.lit(False))),
        ("no_symbol", F.col("symbol").isNull()),
        ("bad_time", J.integer(ENV, "$.data.T").isNull()),
        ("bad_price", J.number(ENV, "$.data.p").isNull()),
        ("bad_quantity", J.number(ENV, "$.data.q").isNull()),
    ]
    expr = F
    for reason, failed in checks:
        expr = expr.when(failed, F.lit(reason))
    return expr


def trade_record_quarantine(records: DataFrame) -> DataFrame:
    """Trade-topic records that cannot become trades, with the first failing reason and raw value."""
    e = envelopes(records).withColumn("reason", trade_quarantine_reason())
    return e.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of records sharing topic and byte-identical value, e.g. producer retries.

    Records are grouped on the 32-byte SHA-256 digest and the length of the
    value instead of the value itself, which keeps the shuffle small; a digest
    collision between different values is not a practical concern.
    """
    keyed = records.filter(F.col("value").isNotNull()).select(
        "topic",
        F.unhex(F.sha2(F.col("value"), 256)).alias("digest"),
        F.length("value").alias("size"),
        "partition",
        "offset",
        "timestamp",
        arrival_order_key(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("k"),
    )
    groups = keyed.groupBy("topic", "digest", "size").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("partition", "k").alias("first_partition"),
        F.min_by("offset", "k").alias("first_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return groups.filter(F.col("copies") >= 2).select("topic", "first_partition", "first_offset", "copies", "first_ts", "last_ts")


def key_symbol_mismatches(records: DataFrame) -> DataFrame:
    """Records whose broker key, envelope symbol and payload symbol disagree."""
    e = envelopes(records).filter(F.col("is_envelope")).select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("symbol"),
        J.text(ENV, "$.data.s").alias("data_symbol"),
    )
    differs = ~F.col("key_text").eqNullSafe(F.col("symbol")) | (
        F.col("data_symbol").isNotNull() & ~F.col("data_symbol").eqNullSafe(F.col("symbol"))
    )
    return e.filter(differs)


def feed_coverage(records: DataFrame) -> DataFrame:
    """Per topic and feed type: records, distinct symbols and time range."""
    e = envelopes(records)
    return e.groupBy("topic", "feed").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def trade_latencies(records: DataFrame) -> DataFrame:
    """Trades (either trade feed) with ``lateness_ms`` = broker time minus trade time."""
    e = trade_messages(records, ("aggTrade", "trade")).withColumn("t_ms", F.col("t_text").try_cast("bigint"))
    t = e.filter(F.col("symbol").isNotNull() & F.col("t_ms").isNotNull())
    return t.select("symbol", (F.unix_millis("timestamp") - F.col("t_ms")).alias("lateness_ms"))


def trade_lateness(records: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per symbol: trades, late trades (beyond the threshold) and lateness extremes and mean."""
    t = trade_latencies(records)
    limit_ms = threshold_seconds * 1000.0
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("lateness_ms") > F.lit(limit_ms), F.lit(1))).alias("late_trades"),
        F.min("lateness_ms").alias("min_lateness_ms"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.avg("lateness_ms").alias("avg_lateness_ms"),
    )


def lateness_quantiles(records: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact trade count and approximate lateness quantiles in ms."""
    t = trade_latencies(records)
    agg = t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("lateness_ms", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}_ms" for q in quantiles]
    return agg.select("symbol", "trades", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def clock_lag_summary(records: DataFrame) -> DataFrame:
    """Per topic and feed: collector lag (ts - E) and broker lag (timestamp - ts) in ms."""
    e = envelopes(records, ts_ms=J.integer(ENV, "$.ts"), e_ms=J.integer(ENV, "$.data.E"))
    t = e.filter(F.col("stream").isNotNull() & F.col("ts_ms").isNotNull() & F.col("e_ms").isNotNull())
    t = t.select(
        "topic",
        "feed",
        (F.col("ts_ms") - F.col("e_ms")).alias("collector_lag_ms"),
        (F.unix_millis("timestamp") - F.col("ts_ms")).alias("broker_lag_ms"),
    )
    return t.groupBy("topic", "feed").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("collector_lag_ms").alias("min_collector_lag_ms"),
        F.max("collector_lag_ms").alias("max_collector_lag_ms"),
        F.avg("collector_lag_ms").alias("avg_collector_lag_ms"),
        F.min("broker_lag_ms").alias("min_broker_lag_ms"),
        F.max("broker_lag_ms").alias("max_broker_lag_ms"),
        F.avg("broker_lag_ms").alias("avg_broker_lag_ms"),
    )


def feed_gaps(records: DataFrame, min_gap_seconds: float = 60.0) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` in each symbol's flow per topic.

    Time is cut into buckets of exactly ``min_gap``.  Two records in one bucket
    are less than ``min_gap`` apart, so every qualifying silence runs from the
    last record of one non-empty bucket to the first record of the next.  Only
    the first and last time of each bucket is kept (a combining aggregate), and
    the ordered comparison runs on those few rows per symbol.
    """
    step = int(round(min_gap_seconds * 1_000_000))
    e = envelopes(records).filter(F.col("symbol").isNotNull()).select("topic", "symbol", "timestamp")
    buckets = e.groupBy("topic", "symbol", floor_ts(F.col("timestamp"), step).alias("bucket")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    w = Window.partitionBy("topic", "symbol").orderBy("bucket")
    pairs = buckets.select("topic", "symbol", F.lag("last_ts").over(w).alias("gap_start"), F.col("first_ts").alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    out = pairs.select("topic", "symbol", "gap_start", "gap_end", seconds.alias("gap_seconds"))
    return out.filter(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))


def kline_integrity_violations(records: DataFrame) -> DataFrame:
    """Closed exchange candles that break a basic candle law, with the laws broken."""
    e = envelopes(records, closed=J.boolean(ENV, "$.data.k.x"))
    e = e.filter(F.col("feed").startswith("kline_") & (F.col("closed") == F.lit(True)))
    k = e.select(
        "partition",
        "offset",
        "symbol",
        J.raw_text(ENV, "$.data.k.i").alias("interval"),
        J.number(ENV, "$.data.k.o").alias("o"),
        J.number(ENV, "$.data.k.h").alias("h"),
        J.number(ENV, "$.data.k.l").alias("l"),
        J.number(ENV, "$.data.k.c").alias("c"),
        J.number(ENV, "$.data.k.v").alias("v"),
        J.integer(ENV, "$.data.k.t").alias("t"),
        J.integer(ENV, "$.data.k.T").alias("t_end"),
        J.integer(ENV, "$.data.k.n").alias("n"),
    )
    k = k.filter(F.col("o").isNotNull() & F.col("h").isNotNull() & F.col("l").isNotNull() & F.col("c").isNotNull() & F.col("v").isNotNull() & F.col("t").isNotNull() & F.col("t_end").isNotNull())
    checks = {
        "open_range": (F.col("l") <= F.col("o")) & (F.col("o") <= F.col("h")),
        "close_range": (F.col("l") <= F.col("c")) & (F.col("c") <= F.col("h")),
        "negative_volume": F.col("v") >= 0,
        "bad_window": F.col("t") < F.col("t_end"),
        "negative_trades": F.col("n").isNull() | (F.col("n") >= 0),
    }
    broken = F.filter(F.array(*[F.when(~checks[name], F.lit(name)) for name in KLINE_LAWS]), lambda x: x.isNotNull())
    out = k.select("partition", "offset", "symbol", "interval", ms_to_ts(F.col("t")).alias("window_start"), broken.alias("violations"))
    return out.filter(F.size("violations") > 0)


def active_symbols_hourly(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and UTC hour of broker time: exact records, approximate distinct symbols."""
    e = envelopes(records).filter(F.col("symbol").isNotNull())
    return e.groupBy("topic", floor_ts(F.col("timestamp"), 3_600_000_000).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
    )
