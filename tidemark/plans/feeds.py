"""Decoding jobs for depth, kline and other-feed topics, plus market views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import decode as D
from tidemark.operators import market as M
from tidemark.operators import reconcile as R
from tidemark.plans.tables import records


def _other(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir, "other_records")


def _kline(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir, "kline_records")


def _depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir, "depth_records")


def _trades(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = ("aggTrade",)) -> DataFrame:
    return D.valid_trades(records(spark, data_dir, "trade_records"), feeds)


def kline_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange candle snapshots of every interval, typed."""
    return D.kline_snapshots(_kline(spark, data_dir))


def kline_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval, close, volume and closed/in-progress status of candles at fifteen intervals."""
    return D.kline_status(_kline(spark, data_dir))


def closed_klines(spark: SparkSession, data_dir: str, interval: str = "1m") -> DataFrame:
    """Closed exchange candles of one interval, missing numbers as zero."""
    out = D.closed_klines(_kline(spark, data_dir), interval)
    return out.select("partition", "offset", "window_start", "symbol", "open", "high", "low", "close", "volume", "trades")


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour ticker and mini-ticker figures."""
    return D.tickers(_other(spark, data_dir))


def book_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and ask messages."""
    return D.book_tickers(_other(spark, data_dir))


def depth_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask levels per order-book change."""
    return D.depth_level_counts(_depth(spark, data_dir))


def depth_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed price level of every order-book change."""
    return D.depth_levels(_depth(spark, data_dir))


def depth_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First changed bid and ask price of every depth record."""
    return D.depth_prices(_depth(spark, data_dir))


def mark_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark price, funding rate and next funding time."""
    return D.mark_prices(_other(spark, data_dir))


def funding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rate and next funding time."""
    return D.funding_rates(_other(spark, data_dir))


def liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forced liquidation orders."""
    return D.liquidations(_other(spark, data_dir))


def open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open interest readings."""
    return D.open_interest(_other(spark, data_dir))


def long_short_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taker long/short ratio readings."""
    return D.long_short_ratios(_other(spark, data_dir))


def quote_spread_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and minute: spread statistics and closing best quote."""
    return M.quote_spread_minutes(_other(spark, data_dir))


def liquidation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidated quantity and notional per symbol, minute and side."""
    return M.liquidation_volume(_other(spark, data_dir))


def funding_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and funding time: first, last, lowest and highest announced rate."""
    return M.funding_snapshots(_other(spark, data_dir))


def open_interest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute open interest per symbol from the latest reading."""
    return M.open_interest_series(_other(spark, data_dir))


def top_symbols_by_quote_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most traded symbols of each day by quote volume."""
    return M.top_symbols_by_quote_volume(_trades(spark, data_dir), k)


def trade_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes where a symbol appears in both the aggregate and individual trade feeds."""
    return M.trade_feed_overlap(_trades(spark, data_dir, ("aggTrade", "trade")))


def depth_activity_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-book churn per symbol and minute."""
    return M.depth_activity_minutes(_depth(spark, data_dir))


def mark_trade_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and minute: last trade price minus last mark price."""
    return M.mark_trade_basis(_trades(spark, data_dir), _other(spark, data_dir))


def candle_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 0.0) -> DataFrame:
    """Derived one-minute candles against the exchange's closed one-minute candles."""
    return R.reconcile_candles(_trades(spark, data_dir), _kline(spark, data_dir), tolerance)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation status counts per symbol and day."""
    return R.reconciliation_summary(candle_reconciliation(spark, data_dir))


def market_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's day across all feeds in one row: prices, turnover, liquidations, funding and open interest."""
    return M.market_days(D.valid_trades(records(spark, data_dir, "trade_records")), records(spark, data_dir, "other_records"))
