"""Feed-health jobs: frames, throughput, quarantine, duplicates, clocks, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ingest as I
from tidemark.operators import monitor as MON
from tidemark.operators import quality as Q
from tidemark.plans.tables import all_records, frames, records
from tidemark.session import stored


def _frames_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.frame_feed(frames(spark, data_dir))


def unwrap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream name and payload of every landed frame."""
    return I.unwrap_frames(frames(spark, data_dir))


def split_malformed_frames(spark: SparkSession, data_dir: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Every frame marked good or bad, with the first reason."""
    return I.split_malformed(frames(spark, data_dir), required)


def select_feeds(spark: SparkSession, data_dir: str, feeds: list[str] | str = "depth_kline_trades", symbols: list[str] | None = None) -> DataFrame:
    """Frames of the subscribed feeds (default: depth, 1m klines and aggregate trades of every symbol)."""
    return I.select_feeds(frames(spark, data_dir), feeds, symbols)


def wrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of every well-formed frame."""
    return I.wrap_envelopes(frames(spark, data_dir))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of every well-formed frame by the default routing rules."""
    return I.route_topics(frames(spark, data_dir))


def message_rate(spark: SparkSession, data_dir: str, every: str = "1 minute") -> DataFrame:
    """Frames per second per feed over aligned windows of landing time."""
    return MON.message_rate(_frames_with_feed(spark, data_dir), every)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total frames and mean rate per feed."""
    return MON.run_summary(_frames_with_feed(spark, data_dir))


def cumulative_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute frames and running total per feed."""
    return MON.cumulative_messages(_frames_with_feed(spark, data_dir))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second frames, rate and running total of all frames; the run's total and mean rate are printed."""
    total = MON.run_summary(frames(spark, data_dir), []).first()
    if total["messages"]:
        print(f"{total['messages']} messages in {total['duration_seconds']:.1f} s, {total['mean_rate']:.2f} a second")
    return MON.throughput(frames(spark, data_dir))


def collector_run_report(spark: SparkSession, data_dir: str, max_silence: str = "60 seconds") -> DataFrame:
    """Each collector run in the landed frames: duration, messages, malformed messages, mean and peak rate."""
    return MON.collector_runs(frames(spark, data_dir), max_silence)


def first_messages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n records of every topic by broker time."""
    return MON.first_messages(all_records(spark, data_dir), n)


def trade_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-topic records that cannot become trades, with the reason.

    The quarantine itself, with the records' raw values, is kept as a table
    in the session's checkpoint folder.
    """
    kept = stored(Q.trade_record_quarantine(records(spark, data_dir, "trade_records")), "trade-quarantine")
    return kept.select("partition", "offset", "reason")


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once to a topic."""
    return Q.duplicate_records(all_records(spark, data_dir))


def key_symbol_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key, envelope symbol and payload symbol disagree."""
    return Q.key_symbol_mismatches(all_records(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feed types deliver data in which topic."""
    return Q.feed_coverage(all_records(spark, data_dir))


def trade_lateness(spark: SparkSession, data_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """How late trades reach the broker, per symbol."""
    return Q.trade_lateness(records(spark, data_dir, "trade_records"), threshold_seconds)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lateness percentiles per symbol."""
    return Q.lateness_quantiles(records(spark, data_dir, "trade_records"))


def clock_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange, collector and broker clocks compared per topic and feed."""
    return Q.clock_lag_summary(all_records(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: float = 60.0) -> DataFrame:
    """Silences longer than a threshold in each symbol's flow per topic."""
    return Q.feed_gaps(all_records(spark, data_dir), min_gap_seconds)


def kline_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed exchange candles breaking a basic candle law."""
    return Q.kline_integrity_violations(records(spark, data_dir, "kline_records"))


def active_symbols_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and approximate distinct symbols per topic and hour."""
    return Q.active_symbols_hourly(all_records(spark, data_dir))
