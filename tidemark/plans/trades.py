"""Trade jobs over a data folder: decoding, candles and whales.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  Prices and volumes come out as doubles; volumes are summed as exact
decimals first so that they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import candles as C
from tidemark.operators import decode as D
from tidemark.operators import impact as IM
from tidemark.operators import whales as W
from tidemark.operators.backfill import missing_ids
from tidemark.plans.tables import records


def trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir, "trade_records")


def agg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate-trade records decoded into typed trades."""
    return D.agg_trades(trade_table(spark, data_dir))


def raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual trade records decoded into typed trades."""
    return D.raw_trades(trade_table(spark, data_dir))


def _candles(spark: SparkSession, data_dir: str, feeds: tuple[str, ...], order: str) -> DataFrame:
    trades = D.valid_trades(trade_table(spark, data_dir), feeds)
    return C.as_double(C.candles(trades, "1m", order=order), ["open", "high", "low", "close", "volume"])


def candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV candles from aggregate trades; open/close by trade time."""
    return _candles(spark, data_dir, ("aggTrade",), "event_time")


def candles_1m_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles whose open/close follow broker arrival order."""
    return _candles(spark, data_dir, ("aggTrade",), "arrival")


def raw_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles from individual trade messages only."""
    return _candles(spark, data_dir, ("trade",), "event_time")


def multi_interval_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles at all fifteen exchange intervals, one minute to one month."""
    trades = D.valid_trades(trade_table(spark, data_dir))
    out = C.multi_interval_candles(trades)
    return C.as_double(out, ["open", "high", "low", "close", "volume"])


def whale_trades(spark: SparkSession, data_dir: str, min_notional: float | None = 10_000.0, min_quantity: float | None = None) -> DataFrame:
    """Aggregate trades at or above a notional or quantity threshold."""
    trades = D.valid_trades(trade_table(spark, data_dir))
    return W.whale_trades(trades, min_notional, min_quantity).select(*W.WHALE_COLUMNS)


def whale_volume(spark: SparkSession, data_dir: str, interval: str = "1m", min_notional: float = 10_000.0) -> DataFrame:
    """Whale volume, notional and count per window and symbol."""
    return W.whale_volume(D.valid_trades(trade_table(spark, data_dir)), interval, min_notional)


def whale_share_per_candle(spark: SparkSession, data_dir: str, min_notional: float = 10_000.0) -> DataFrame:
    """Share of each one-minute candle's volume that came from whale trades."""
    return W.whale_share_per_candle(D.valid_trades(trade_table(spark, data_dir)), min_notional)


def trade_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99/p99.9 of trade notional per symbol."""
    q = W.notional_quantiles(D.valid_trades(trade_table(spark, data_dir)), [0.5, 0.9, 0.99, 0.999])
    return q.select(
        "symbol",
        "trades",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        F.col("q")[3].alias("p999"),
    )


def adaptive_whale_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades at or above their symbol's approximate 99.9th notional percentile."""
    return W.adaptive_whale_trades(D.valid_trades(trade_table(spark, data_dir)))


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aggregate trade against the best quote in force at its time, with its cost over the mid price."""
    return IM.trade_quote_match(D.valid_trades(trade_table(spark, data_dir)), records(spark, data_dir, "other_records"))


def whale_impact(spark: SparkSession, data_dir: str, min_notional: float = 10_000.0) -> DataFrame:
    """How the price moved one and five minutes after each whale trade, in the whale's direction."""
    return IM.whale_impact(D.valid_trades(trade_table(spark, data_dir)), min_notional)


def trade_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades that never arrived, as id ranges per symbol to fetch from the exchange."""
    return missing_ids(trade_table(spark, data_dir))
