"""Streaming jobs over a data folder, each run once to completion.

Every function starts its stream from the landed table, runs until everything
available is processed and returns the sink's content as a batch DataFrame.
Results and checkpoint go to the folder ``work``; a second call with the same
folder reads only what has landed since and adds to the result.  Without one,
a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) is taken.  Production deployments run the same
``tidemark.streaming.jobs`` pipelines against Kafka with a processing time
trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import decode as D
from tidemark.operators import market as M
from tidemark.operators.candles import CANDLE_COLUMNS
from tidemark.operators import book as B
from tidemark.operators import history as H
from tidemark.plans.tables import RECORD_TABLES, all_records, records, table_path
from tidemark.session import apply_defaults, new_work_dir, path_exists
from tidemark.sources import sinks as S
from tidemark.sources.topics import RECORD_COLUMNS, ends, from_positions, read_records, segment_records, stream_frames, stream_records
from tidemark.streaming import jobs as JOBS
from tidemark.streaming import live as L
from tidemark.streaming.runner import run_side_by_side, run_until_caught_up
from tidemark.streaming.service import CandleService

REPLAY_STREAMS = 8


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    apply_defaults(spark)
    return stream_records(spark, table_path(data_dir, table), max_files)


def _work(spark: SparkSession, name: str, work: str | None = None) -> tuple[str, str, str]:
    work = work or new_work_dir(spark, name)
    return work, os.path.join(work, "out"), os.path.join(work, "checkpoint")


def _append_job(spark: SparkSession, name: str, work: str | None, df: DataFrame) -> DataFrame:
    _, out, cp = _work(spark, name, work)
    JOBS.run_append_to_files(df, out, cp)
    return spark.read.schema(df.schema).parquet(out)


def _update_job(spark: SparkSession, name: str, work: str | None, df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    _, out, cp = _work(spark, name, work)
    JOBS.run_update_to_store(df, out, cp)
    return S.read_latest(spark, out, keys, columns)


def depth_quote_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the depth topic from its earliest record: symbol and first bid/ask price per record."""
    return _append_job(spark, "depth_quote_job", work, D.depth_prices(_stream(spark, data_dir, "depth_records")))


def exchange_kline_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream every exchange candle snapshot into the typed kline view."""
    return _append_job(spark, "exchange_kline_job", work, D.kline_view(_stream(spark, data_dir, "kline_records")))


def whale_detection_job(spark: SparkSession, data_dir: str, min_notional: float = 10_000.0, work: str | None = None) -> DataFrame:
    """Stream aggregate trades and alert on each trade with notional at or above the threshold."""
    return _append_job(spark, "whale_detection_job", work, JOBS.whale_alert_stream(_stream(spark, data_dir, "trade_records"), min_notional))


def trade_candle_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The flagship stream: one-minute candles revised as trades arrive (update mode, no watermark)."""
    stream = JOBS.candle_stream(_stream(spark, data_dir, "trade_records"))
    return _update_job(spark, "trade_candle_job", work, stream, ["window_start", "symbol"], CANDLE_COLUMNS)


def candle_store_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming candles loaded into a versioned store; the store's current rows."""
    stream = JOBS.candle_stream(_stream(spark, data_dir, "trade_records"))
    return _update_job(spark, "candle_store_job", work, stream, ["window_start", "symbol"], CANDLE_COLUMNS)


def multi_interval_candle_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming candles at all fifteen intervals, one minute to one month; the store's current rows."""
    stream = JOBS.multi_interval_candle_stream(_stream(spark, data_dir, "trade_records"))
    keys = ["interval", "window_start", "symbol"]
    return _update_job(spark, "multi_interval_candle_stream", work, stream, keys, ["interval"] + CANDLE_COLUMNS)


def candles_append_watermark(spark: SparkSession, data_dir: str, watermark: str = "10 minutes", work: str | None = None) -> DataFrame:
    """Final one-minute candles emitted once per window after the watermark passes."""
    stream = JOBS.candle_stream(_stream(spark, data_dir, "trade_records"), watermark=watermark)
    return _append_job(spark, "candles_append_watermark", work, stream)


def running_message_count_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Live running count of landed frames per feed."""
    apply_defaults(spark)
    frames = stream_frames(spark, table_path(data_dir, "ws_frames"))
    stream = JOBS.running_count_stream(frames)
    return _update_job(spark, "running_message_count_stream", work, stream, ["feed"], ["feed", "messages", "last_ingest_ts"])


def latest_kline_board(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Newest snapshot of every exchange candle per symbol, interval and start."""
    rows = M.kline_board_rows(_stream(spark, data_dir, "kline_records"))
    keys = ["symbol", "interval", "window_start"]
    values = ["open", "high", "low", "close", "volume", "trades", "is_candle_closed"]
    return _update_job(spark, "latest_kline_board", work, JOBS.latest_stream(rows, keys, values), keys, keys + values)


def latest_book_quotes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Current best bid and ask per symbol; a late message never replaces a newer quote."""
    rows = M.book_quote_rows(_stream(spark, data_dir, "other_records"))
    values = ["bid_price", "bid_qty", "ask_price", "ask_qty", "quote_ts"]
    return _update_job(spark, "latest_book_quotes", work, JOBS.latest_stream(rows, ["symbol"], values), ["symbol"], ["symbol"] + values)


def latest_tickers(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Latest 24-hour ticker figures per symbol."""
    rows = M.ticker_rows(_stream(spark, data_dir, "other_records"))
    values = ["feed", "close", "change_pct", "volume_24h", "ticker_ts"]
    return _update_job(spark, "latest_tickers", work, JOBS.latest_stream(rows, ["symbol"], values), ["symbol"], ["symbol"] + values)


def _all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landed topics as one stream."""
    first, *others = [_stream(spark, data_dir, t) for t in RECORD_TABLES]
    for s in others:
        first = first.unionByName(s)
    return first


def _start_positions(spark: SparkSession, data_dir: str, start: dict[str, str | dict[int, int]]) -> DataFrame:
    """``(topic, partition, first)`` for every partition that doesn't start at its earliest record."""
    given = [(t, int(p), int(o)) for t, s in start.items() if isinstance(s, dict) for p, o in s.items()]
    latest = [t for t, s in start.items() if s == "latest"]
    rows = spark.createDataFrame(given, "topic string, partition int, first bigint")
    return rows.unionByName(ends(all_records(spark, data_dir).where(F.col("topic").isin(latest)))) if latest else rows


def read_topic_from_offsets(
    spark: SparkSession, data_dir: str, start: dict[str, str | dict[int, int]] | None = None, work: str | None = None
) -> DataFrame:
    """Raw records of the four topics from given start positions, delivered by a stream.

    ``start`` maps a topic to ``earliest`` (the default), ``latest`` or a map from
    partition to first offset; partitions missing from that map start at their
    earliest record.  ``latest`` starts after the last record present when the
    job first starts; a later call with the same folder goes on from there.
    """
    apply_defaults(spark)
    work, _, _ = _work(spark, "read_topic_from_offsets", work)
    kept = os.path.join(work, "positions")
    if not path_exists(spark, kept):
        _start_positions(spark, data_dir, start or {}).write.parquet(kept)
    stream = from_positions(_all_topics(spark, data_dir), spark.read.parquet(kept))
    return _append_job(spark, "read_topic_from_offsets", work, stream.select(*RECORD_COLUMNS))


def replay_topic_capped(spark: SparkSession, data_dir: str, max_per_trigger: int = 1000, work: str | None = None) -> DataFrame:
    """Replay the whole history of the four topics in micro-batches of at most ``max_per_trigger`` records.

    The history is cut into ``REPLAY_STREAMS`` stretches.  Each is replayed in
    order by a stream of its own, all at the same time.
    """
    apply_defaults(spark)
    work, out, cp = _work(spark, "replay_topic_capped", work)
    segments = segment_records(all_records(spark, data_dir), os.path.join(work, "segments"), max_per_trigger, REPLAY_STREAMS)
    stretches = [s for s in (f"stretch={i}" for i in range(REPLAY_STREAMS)) if path_exists(spark, os.path.join(segments, s))]
    streams = [stream_records(spark, os.path.join(segments, s), max_files_per_trigger=1) for s in stretches]
    largest = read_records(spark, segments).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] or 0
    if largest > max_per_trigger:
        raise RuntimeError(f"a segment, and so a micro-batch, has {largest} records, above the cap of {max_per_trigger}")
    run_side_by_side([(S.file_sink_writer(df, os.path.join(out, s)), os.path.join(cp, s)) for df, s in zip(streams, stretches)])
    replayed = all_records(spark, data_dir).select(*RECORD_COLUMNS).limit(0)
    for df, s in zip(streams, stretches):
        replayed = replayed.unionByName(spark.read.schema(df.schema).parquet(os.path.join(out, s)).select(*RECORD_COLUMNS))
    return replayed


def topic_archive_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Archive the four topics to Parquet partitioned by topic and UTC record date, idempotently."""
    _, out, cp = _work(spark, "topic_archive_job", work)
    JOBS.run_archive(_all_topics(spark, data_dir), out, cp)
    return spark.read.parquet(out).select(*RECORD_COLUMNS, "record_date")


def frame_ingest_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Frames to routed, symbol-keyed envelopes with malformed frames quarantined."""
    _, out, cp = _work(spark, "frame_ingest_job", work)
    apply_defaults(spark)
    JOBS.run_frame_ingest(stream_frames(spark, table_path(data_dir, "ws_frames")), out, cp)
    return spark.read.parquet(os.path.join(out, "envelopes")).select("offset", "topic", "symbol", "stream", "data", "ts")


def console_sink(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Print the trade, first-level and exchange candle views of every micro-batch to the console.

    Returns one row per micro-batch printed: its view, id and number of rows.
    """
    work, _, _ = _work(spark, "console_sink", work)
    views = {"trades": (D.agg_trades, "trade_records"), "depth_prices": (D.depth_prices, "depth_records"), "klines": (D.kline_view, "kline_records")}
    rows = []
    for name, (view, table) in views.items():
        printed: list[tuple[int, int]] = []
        run_until_caught_up(S.console_writer(view(_stream(spark, data_dir, table)), printed=printed), os.path.join(work, name))
        rows += [(name, batch_id, n) for batch_id, n in printed]
    return spark.createDataFrame(rows, "view string, batch_id bigint, printed_rows bigint")


def order_book_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each symbol's order book, kept current from the streamed book changes; levels ranked from the best price."""
    changes = B.last_changes(B.level_changes(_stream(spark, data_dir, "depth_records")))
    return B.standing_book(_update_job(spark, "order_book_job", work, changes, B.LEVEL, [*B.LEVEL, "quantity", "update_id"]))


def candle_history_job(spark: SparkSession, data_dir: str, max_fill: str = "1 day", work: str | None = None) -> DataFrame:
    """The best one-minute candle history, stored so that a rerun replaces candles by symbol and minute."""
    _, store, _ = _work(spark, "candle_history_job", work)
    trades = D.valid_trades(records(spark, data_dir, "trade_records"))
    S.replace_rows(H.candle_history(trades, records(spark, data_dir, "kline_records"), max_fill), store)
    return S.read_latest(spark, store, ["window_start", "symbol"], H.HISTORY_COLUMNS)


def live_candle_service_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The whole chain from landed frames to current one-minute candles; the store after all frames so far.

    This runs :class:`tidemark.streaming.service.CandleService` until it has
    caught up; ``python -m tidemark serve`` runs it until it is stopped.
    """
    service = CandleService(spark, table_path(data_dir, "ws_frames"), _work(spark, "live_candle_service_job", work)[0])
    service.catch_up()
    return service.candles()


def clean_trade_feed_job(spark: SparkSession, data_dir: str, max_delay: str = "10 minutes", work: str | None = None) -> DataFrame:
    """A feed of aggregate trades, each once although producers resend messages."""
    JOBS.use_rocksdb_state(spark)
    return _append_job(spark, "clean_trade_feed_job", work, L.clean_trades(_stream(spark, data_dir, "trade_records"), max_delay))


def hourly_volatility_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Hourly candles built from streamed one-minute candles, with how restless each hour was."""
    _, store, cp = _work(spark, "hourly_volatility_job", work)
    L.run_hours(_stream(spark, data_dir, "trade_records"), store, cp)
    return S.read_latest(spark, os.path.join(store, "hours"), ["window_start", "symbol"], L.HOUR_COLUMNS)


def live_reconciliation_job(spark: SparkSession, data_dir: str, delay: str = "1 hour", work: str | None = None) -> DataFrame:
    """Final verdicts on our one-minute candles against the exchange's, while both topics stream."""
    JOBS.use_rocksdb_state(spark)
    trades, klines = (_stream(spark, data_dir, t) for t in ("trade_records", "kline_records"))
    return _append_job(spark, "live_reconciliation_job", work, L.final_verdicts(trades, klines, delay))
