"""Structured Streaming jobs built from the batch operators.

Each ``*_stream`` function turns a streaming DataFrame of records or frames
into the job's streaming result; each ``run_*`` function wires it to a sink
and a checkpoint and runs it until it has caught up.  Restarting a job on
the same checkpoint resumes from the committed source offsets and state, so
nothing is lost or counted twice; sinks are either Spark's exactly-once file
sink or idempotent per-batch writers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import floor_ts, utc_date
from tidemark.operators import decode as D
from tidemark.operators import ingest as I
from tidemark.operators import market as M
from tidemark.operators.candles import CANDLE_COLUMNS, candles, multi_interval_candle_updates
from tidemark.operators.whales import whale_trades
from tidemark.sources import sinks as S
from tidemark.session import path_exists
from tidemark.streaming.runner import run_until_caught_up, use_rocksdb_state

CANDLE_VALUES = ["open", "high", "low", "close", "volume"]


# ---------------------------------------------------------------- transformations


def candle_stream(records: DataFrame, interval: str = "1m", watermark: str | None = None) -> DataFrame:
    """Candles revised as trades arrive (no watermark), or final once the watermark passes."""
    trades = D.valid_trades(records)
    if watermark:
        trades = trades.withWatermark("event_ts", watermark)
    out = candles(trades, interval, streaming_window=True)
    return out.select(*[F.col(c).cast("double").alias(c) if c in CANDLE_VALUES else F.col(c) for c in CANDLE_COLUMNS])


def multi_interval_candle_stream(records: DataFrame) -> DataFrame:
    """Candles at all fifteen exchange intervals, revised as trades arrive (update mode)."""
    out = multi_interval_candle_updates(D.valid_trades(records))
    return out.select(*[F.col(c).cast("double").alias(c) if c in CANDLE_VALUES else F.col(c) for c in out.columns])


def whale_alert_stream(records: DataFrame, min_notional: float = 10_000.0) -> DataFrame:
    """One alert per trade whose notional reaches ``min_notional``."""
    whales = whale_trades(D.valid_trades(records), min_notional)
    return whales.select("partition", "offset", "symbol", "event_ts", "price", "quantity", "notional", "is_buyer_maker")


def running_count_stream(frames: DataFrame) -> DataFrame:
    """Frames per feed and the latest landing time, kept as streaming state."""
    return I.frame_feed(frames).groupBy("feed").agg(
        F.count(F.lit(1)).alias("messages"), F.max("ingest_ts").alias("last_ingest_ts")
    )


def latest_stream(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Newest row per key (by the ``o`` order column), kept as streaming state."""
    return M.latest_per_key(rows, keys, values)


# ---------------------------------------------------------------- sinks and runs


def state_partitions(spark: SparkSession) -> int:
    """Default partitions for streaming state: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def run_append_to_files(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once."""
    writer = S.file_sink_writer(df, out, partition_by)
    return run_until_caught_up(writer, checkpoint, state_partitions=state_partitions(df.sparkSession))


def run_update_to_store(df: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Run an update-mode aggregation into a versioned store (one folder per batch)."""
    use_rocksdb_state(df.sparkSession)
    writer = S.versioned_store_writer(df, store, "update")
    return run_until_caught_up(writer, checkpoint, state_partitions=state_partitions(df.sparkSession))


def archive_batch(batch: DataFrame, batch_id: int, archive: str) -> None:
    """Append one micro-batch of records to the archive, skipping records already in it.

    A record is identified by (topic, partition, offset).  To find what is
    already archived, only the archive's dates and offsets between the batch's
    first and last are read, which partition pruning and Parquet statistics
    narrow down.  So a rerun over the same records, or a batch replayed after a failure, adds
    nothing, and the lookup stays proportional to the batch.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates(["topic", "partition", "offset"]).persist()
    try:
        fresh = batch
        if path_exists(spark, archive):
            held = batch.agg(
                F.min("record_date").alias("since"), F.max("record_date").alias("until"), F.min("offset").alias("low"), F.max("offset").alias("high")
            ).first()
            if held["since"] is not None:
                existing = spark.read.schema(batch.schema).parquet(archive)
                existing = existing.where(F.col("record_date").between(held["since"], held["until"]) & F.col("offset").between(held["low"], held["high"]))
                fresh = batch.join(existing.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
        # Few files for a small topic-day; a large one is split over as many writers as its size asks for.
        grouped = fresh.hint("rebalance", "topic", "record_date")
        grouped.write.mode("append").partitionBy("topic", "record_date").parquet(archive)
    finally:
        batch.unpersist()


def archive_stream(records: DataFrame) -> DataFrame:
    """Raw records with the UTC date of their broker time."""
    return records.withColumn("record_date", utc_date(F.col("timestamp")))


def run_archive(records: DataFrame, archive: str, checkpoint: str) -> StreamingQuery:
    """Archive a stream of records into ``archive`` partitioned by topic and record date."""
    writer = archive_stream(records).writeStream.outputMode("append").foreachBatch(lambda b, i: archive_batch(b, i, archive))
    return run_until_caught_up(writer, checkpoint)


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write one micro-batch of ingested frames: envelopes, routed records, quarantine and frames per second.

    Each output goes to its own ``batch_id=N`` folder with overwrite, so a
    replayed batch replaces exactly what it wrote before.
    """
    batch = batch.persist()
    try:
        good = batch.filter(F.col("reason").isNull())
        tag = f"batch_id={batch_id}"
        good.select("offset", "topic", "symbol", "stream", "data", "ts").write.mode("overwrite").parquet(
            os.path.join(out, "envelopes", tag)
        )
        records = S.to_records(good, F.col("topic"), F.col("symbol"), I.envelope_json(good))
        records.write.mode("overwrite").partitionBy("topic").parquet(os.path.join(out, "topics", tag))
        batch.filter(F.col("reason").isNotNull()).select("offset", "ingest_ts", "reason", "frame").write.mode("overwrite").parquet(
            os.path.join(out, "quarantine", tag)
        )
        seconds = batch.groupBy(floor_ts(F.col("ingest_ts"), 1_000_000).alias("window_start"))
        seconds.agg(F.count(F.lit(1)).alias("messages"), F.count("reason").alias("malformed")).write.mode("overwrite").parquet(
            os.path.join(out, "throughput", tag)
        )
    finally:
        batch.unpersist()


def run_frame_ingest(frames: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Route a stream of frames into topics, quarantining malformed ones."""
    writer = I.ingest_frames(frames).writeStream.outputMode("append").foreachBatch(lambda b, i: ingest_batch(b, i, out))
    return run_until_caught_up(writer, checkpoint)
