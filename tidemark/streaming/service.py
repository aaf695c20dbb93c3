"""A service that turns landed websocket frames into topics, candles, book changes and exchange candles.

Four linked streams share one folder.  The first lands every frame as a record of
its topic; the others read the topics as they grow.  Each keeps its own
checkpoint there, so the service can stop at any point and go on later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators import decode as D
from tidemark.operators import ingest as I
from tidemark.operators.candles import CANDLE_COLUMNS
from tidemark.session import apply_defaults
from tidemark.sources import sinks as S
from tidemark.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA, stream_frames
from tidemark.streaming.jobs import candle_stream, state_partitions
from tidemark.streaming.runner import run_until_caught_up, start_continuous, use_rocksdb_state

# Micro-batch cadence of each stream.
TRIGGERS = {"topics": "1 second", "candles": "60 seconds", "depth_prices": "1 second", "klines": "60 seconds"}

QUARANTINE = "quarantine"


def topic_records(frames: DataFrame, partitions: int = 12) -> DataFrame:
    """Landed frames as broker records: the envelope in its topic, keyed by symbol.

    All records of a symbol share one of ``partitions`` partitions, and the
    frame's offset stays its position.  A malformed frame becomes a record of the
    topic ``quarantine``, with the reason as its key and the frame as its value.
    """
    e = I.ingest_frames(frames)
    bad = F.col("reason").isNotNull()
    key = F.when(bad, F.col("reason")).otherwise(F.col("symbol"))
    return e.select(
        key.cast("binary").alias("key"),
        F.when(bad, F.col("frame")).otherwise(I.envelope_json(e)).cast("binary").alias("value"),
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.col("topic")).alias("topic"),
        F.pmod(F.crc32(key.cast("binary")), F.lit(partitions)).cast("int").alias("partition"),
        "offset",
        F.col("ingest_ts").alias("timestamp"),
    )


class CandleService:
    """Runs the streams from ``frames`` (a folder or table of landed frames) into the folder ``work``."""

    def __init__(self, spark: SparkSession, frames: str, work: str, triggers: dict[str, str] | None = None) -> None:
        self.spark, self.frames, self.work = apply_defaults(spark), frames, work
        self.triggers = TRIGGERS | (triggers or {})
        self.queries: dict[str, StreamingQuery] = {}

    def _path(self, *parts: str) -> str:
        return os.path.join(self.work, *parts)

    def _topic(self, name: str) -> DataFrame:
        # The folder is partitioned by topic.  Spark puts such columns last once there are files, so the schema does from the start.
        schema = StructType(sorted(RECORD_SCHEMA, key=lambda f: f.name == "topic"))
        return self.spark.readStream.schema(schema).parquet(self._path("topics")).where(F.col("topic") == name).select(*RECORD_COLUMNS)

    def _writer(self, name: str) -> DataStreamWriter:
        if name == "topics":
            return S.file_sink_writer(topic_records(stream_frames(self.spark, self.frames)), self._path("topics"), ["topic"])
        if name == "candles":
            return S.versioned_store_writer(candle_stream(self._topic("trade")), self._path("candles"))
        view = D.depth_prices(self._topic("depth")) if name == "depth_prices" else D.kline_view(self._topic("kline"))
        return S.file_sink_writer(view, self._path(name))

    def start(self) -> None:
        """Start all streams; they take up frames that land from now on until :meth:`stop`."""
        use_rocksdb_state(self.spark)
        for name, trigger in self.triggers.items():
            self.queries[name] = start_continuous(self._writer(name), self._path("checkpoints", name), trigger, state_partitions=state_partitions(self.spark))

    def wait(self) -> None:
        """Block until the service is stopped; if a stream fails, stop the others and raise its error."""
        try:
            while all(q.isActive for q in self.queries.values()):
                self.spark.streams.awaitAnyTermination(10)
                self.spark.streams.resetTerminated()
            failed = {name: q.exception() for name, q in self.queries.items() if q.exception()}
        finally:
            self.stop()
        if failed:
            raise RuntimeError(f"streams failed: {failed}")

    def stop(self) -> None:
        """Stop all streams; work in progress is done again after the next start."""
        for q in self.queries.values():
            q.stop()

    def catch_up(self) -> None:
        """Process everything that has landed, then return."""
        use_rocksdb_state(self.spark)
        for name in self.triggers:
            run_until_caught_up(self._writer(name), self._path("checkpoints", name), state_partitions=state_partitions(self.spark))

    def candles(self) -> DataFrame:
        """The candle store's current rows."""
        return S.read_latest(self.spark, self._path("candles"), ["window_start", "symbol"], CANDLE_COLUMNS)
