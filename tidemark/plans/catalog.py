"""Every job by name, with its result key and the name of its reference SQL.

Used by the command line (``python -m tidemark``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import feeds, health, streams, trades


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    key: tuple[str, ...]
    sql: str | None = None


PK = ("partition", "offset")
MIN_SYM = ("window_start", "symbol")

JOBS: dict[str, Job] = {
    "agg_trades": Job(trades.agg_trades, PK, "agg_trades"),
    "raw_trades": Job(trades.raw_trades, PK, "raw_trades"),
    "kline_snapshots": Job(feeds.kline_snapshots, PK, "kline_snapshots"),
    "kline_status": Job(feeds.kline_status, PK, "kline_status"),
    "tickers": Job(feeds.tickers, PK, "tickers"),
    "book_tickers": Job(feeds.book_tickers, PK, "book_tickers"),
    "depth_level_counts": Job(feeds.depth_level_counts, PK, "depth_level_counts"),
    "depth_levels": Job(feeds.depth_levels, PK + ("side", "level"), "depth_levels"),
    "depth_prices": Job(feeds.depth_prices, PK, "depth_prices"),
    "mark_prices": Job(feeds.mark_prices, PK, "mark_prices"),
    "funding_rates": Job(feeds.funding_rates, PK, "funding_rates"),
    "liquidations": Job(feeds.liquidations, PK, "liquidations"),
    "open_interest": Job(feeds.open_interest, PK, "open_interest"),
    "long_short_ratios": Job(feeds.long_short_ratios, PK, "long_short_ratios"),
    "closed_klines": Job(feeds.closed_klines, PK, "closed_klines"),
    "candles_1m": Job(trades.candles_1m, MIN_SYM, "candles_1m"),
    "candles_1m_arrival": Job(trades.candles_1m_arrival, MIN_SYM, "candles_1m_arrival"),
    "raw_trade_candles": Job(trades.raw_trade_candles, MIN_SYM, "raw_trade_candles"),
    "multi_interval_candles": Job(trades.multi_interval_candles, ("interval",) + MIN_SYM, "multi_interval_candles"),
    "whale_trades": Job(trades.whale_trades, PK, "whale_trades"),
    "whale_volume": Job(trades.whale_volume, MIN_SYM, "whale_volume"),
    "whale_share_per_candle": Job(trades.whale_share_per_candle, MIN_SYM, "whale_share_per_candle"),
    "trade_notional_quantiles": Job(trades.trade_notional_quantiles, ("symbol",)),
    "adaptive_whale_trades": Job(trades.adaptive_whale_trades, PK),
    "quote_spread_minutes": Job(feeds.quote_spread_minutes, MIN_SYM, "quote_spread_minutes"),
    "liquidation_volume": Job(feeds.liquidation_volume, MIN_SYM + ("side",), "liquidation_volume"),
    "funding_snapshots": Job(feeds.funding_snapshots, ("symbol", "funding_ts"), "funding_snapshots"),
    "open_interest_series": Job(feeds.open_interest_series, MIN_SYM, "open_interest_series"),
    "top_symbols_by_quote_volume": Job(feeds.top_symbols_by_quote_volume, ("day", "rank"), "top_symbols_by_quote_volume"),
    "trade_feed_overlap": Job(feeds.trade_feed_overlap, MIN_SYM, "trade_feed_overlap"),
    "depth_activity_minutes": Job(feeds.depth_activity_minutes, MIN_SYM, "depth_activity_minutes"),
    "mark_trade_basis": Job(feeds.mark_trade_basis, MIN_SYM, "mark_trade_basis"),
    "candle_reconciliation": Job(feeds.candle_reconciliation, MIN_SYM, "candle_reconciliation"),
    "reconciliation_summary": Job(feeds.reconciliation_summary, ("symbol", "day"), "reconciliation_summary"),
    "unwrap_frames": Job(health.unwrap_frames, ("offset",), "unwrap_frames"),
    "split_malformed_frames": Job(health.split_malformed_frames, ("offset",), "split_malformed_frames"),
    "select_feeds": Job(health.select_feeds, ("offset",), "select_feeds"),
    "wrap_envelopes": Job(health.wrap_envelopes, ("offset",), "wrap_envelopes"),
    "route_topics": Job(health.route_topics, ("offset",), "route_topics"),
    "message_rate": Job(health.message_rate, ("window_start", "feed"), "message_rate"),
    "run_summary": Job(health.run_summary, ("feed",), "run_summary"),
    "cumulative_messages": Job(health.cumulative_messages, ("feed", "window_start"), "cumulative_messages"),
    "throughput": Job(health.throughput, ("window_start",), "throughput"),
    "first_messages": Job(health.first_messages, ("topic",) + PK, "first_messages"),
    "trade_record_quarantine": Job(health.trade_record_quarantine, PK, "trade_record_quarantine"),
    "duplicate_records": Job(health.duplicate_records, ("topic", "first_partition", "first_offset"), "duplicate_records"),
    "key_symbol_mismatches": Job(health.key_symbol_mismatches, ("topic",) + PK, "key_symbol_mismatches"),
    "feed_coverage": Job(health.feed_coverage, ("topic", "feed"), "feed_coverage"),
    "trade_lateness": Job(health.trade_lateness, ("symbol",), "trade_lateness"),
    "lateness_quantiles": Job(health.lateness_quantiles, ("symbol",)),
    "clock_lag_summary": Job(health.clock_lag_summary, ("topic", "feed"), "clock_lag_summary"),
    "feed_gaps": Job(health.feed_gaps, ("topic", "symbol", "gap_start"), "feed_gaps"),
    "kline_integrity_violations": Job(health.kline_integrity_violations, PK, "kline_integrity_violations"),
    "active_symbols_hourly": Job(health.active_symbols_hourly, ("topic", "window_start")),
    "depth_quote_job": Job(streams.depth_quote_job, PK, "depth_prices"),
    "trade_candle_job": Job(streams.trade_candle_job, MIN_SYM, "candles_1m"),
    "exchange_kline_job": Job(streams.exchange_kline_job, PK, "kline_view"),
    "whale_detection_job": Job(streams.whale_detection_job, PK, "whale_alerts"),
    "candle_store_job": Job(streams.candle_store_job, MIN_SYM, "candles_1m"),
    "candles_append_watermark": Job(streams.candles_append_watermark, MIN_SYM),
    "multi_interval_candle_stream": Job(streams.multi_interval_candle_stream, ("interval",) + MIN_SYM, "multi_interval_candles"),
    "running_message_count_stream": Job(streams.running_message_count_stream, ("feed",), "running_message_count"),
    "latest_kline_board": Job(streams.latest_kline_board, ("symbol", "interval", "window_start"), "latest_kline_board"),
    "latest_book_quotes": Job(streams.latest_book_quotes, ("symbol",), "latest_book_quotes"),
    "latest_tickers": Job(streams.latest_tickers, ("symbol",), "latest_tickers"),
    "read_topic_from_offsets": Job(streams.read_topic_from_offsets, ("topic",) + PK, "all_topic_records"),
    "replay_topic_capped": Job(streams.replay_topic_capped, ("topic",) + PK, "all_topic_records"),
    "topic_archive_job": Job(streams.topic_archive_job, ("topic",) + PK, "archived_records"),
    "frame_ingest_job": Job(streams.frame_ingest_job, ("offset",), "frame_ingest"),
    "console_sink": Job(streams.console_sink, ("view", "batch_id")),
    "market_day_report": Job(feeds.market_day_report, ("day", "symbol"), "market_day_report"),
    "trade_quote_match": Job(trades.trade_quote_match, PK, "trade_quote_match"),
    "whale_impact": Job(trades.whale_impact, PK, "whale_impact"),
    "trade_backfill": Job(trades.trade_backfill, ("symbol", "first_missing_id"), "trade_backfill"),
    "collector_run_report": Job(health.collector_run_report, ("run_start",), "collector_run_report"),
    "candle_history_job": Job(streams.candle_history_job, MIN_SYM, "candle_history"),
    "order_book_job": Job(streams.order_book_job, ("symbol", "side", "rank"), "order_book"),
    "live_candle_service_job": Job(streams.live_candle_service_job, MIN_SYM, "live_candles"),
    "clean_trade_feed_job": Job(streams.clean_trade_feed_job, ("symbol", "trade_id"), "clean_trades"),
    "hourly_volatility_job": Job(streams.hourly_volatility_job, MIN_SYM, "hourly_volatility"),
    "live_reconciliation_job": Job(streams.live_reconciliation_job, MIN_SYM, "live_reconciliation"),
}
