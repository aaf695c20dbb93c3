"""Running streaming queries with a checkpoint, to completion or forever.

``run_until_caught_up`` starts a query with ``availableNow`` so it reads
everything present, in as many micro-batches as its source options allow,
and stops by itself.  Running it again on the same checkpoint continues from
the committed offsets: nothing is lost and nothing is read twice.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from tidemark.sources.sinks import console_writer, versioned_store_writer

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap (takes effect for new checkpoints).

    With changelog checkpointing each micro-batch uploads only the state rows it
    changed instead of a snapshot of the whole store.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _start(spark: SparkSession | None, writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start a query with its own number of shuffle (and state) partitions.

    A stream copies the session's settings when it starts and its checkpoint
    keeps the partition count from then on, so the caller's session is restored
    right after the start.
    """
    if not state_partitions or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


class BatchLog(StreamingQueryListener):
    """Id and input rows of every micro-batch of the queries that run while this listens.

    A query itself remembers only its last hundred micro-batches.
    """

    def __init__(self) -> None:
        self.batches: dict[str, list[tuple[int, int]]] = {}
        self.ended: dict[str, threading.Event] = {}

    def _end_of(self, run: str) -> threading.Event:
        return self.ended.setdefault(run, threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.batches.setdefault(str(p.runId), []).append((int(p.batchId), int(p.numInputRows)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._end_of(str(event.runId)).set()

    def rows(self, query: StreamingQuery, timeout: float = 60.0) -> list[tuple[int, int]]:
        """All micro-batches of a query that has ended; its last reports may still be on their way."""
        self._end_of(str(query.runId)).wait(timeout)
        return self.batches.get(str(query.runId), [])


def run_logged(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> list[tuple[int, int]]:
    """Run a stream over everything available; ``(batch_id, input rows)`` of every micro-batch."""
    log = BatchLog()
    spark.streams.addListener(log)
    try:
        return log.rows(run_until_caught_up(writer, checkpoint))
    finally:
        spark.streams.removeListener(log)


def run_side_by_side(streams: list[tuple[DataStreamWriter, str]]) -> list[StreamingQuery]:
    """Run streams ``(writer, checkpoint)`` at the same time over everything available.

    Small micro-batches mostly wait for files and for the scheduler, so several
    streams end much sooner together than one after another.
    """
    with ThreadPoolExecutor(max(1, len(streams))) as pool:
        return list(pool.map(lambda s: run_until_caught_up(*s), streams))


def run_until_caught_up(
    writer: DataStreamWriter,
    checkpoint: str,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a stream over everything available, then stop; raise if it failed.

    ``state_partitions`` sets the partitions of the query's shuffles and
    streaming state when it first starts (a restart keeps the checkpoint's).
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = _start(SparkSession.getActiveSession(), w, state_partitions)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def start_continuous(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a long-running stream with a processing-time trigger."""
    w = writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
    if name:
        w = w.queryName(name)
    return _start(SparkSession.getActiveSession(), w, state_partitions)


def progress_rows(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch_id, input rows)`` of the last hundred micro-batches; :func:`run_logged` has all."""
    return [(int(p["batchId"]), int(p["numInputRows"])) for p in query.recentProgress]


def write_console(df: DataFrame, checkpoint: str, mode: str = "append", trigger: str = "1 minute", rows: int = 20) -> StreamingQuery:
    """Start printing the first rows of every micro-batch of a stream to the console at a fixed trigger."""
    return start_continuous(console_writer(df, mode, rows), checkpoint, trigger)


def write_store(df: DataFrame, store: str, checkpoint: str, trigger: str = "1 minute", mode: str = "update") -> StreamingQuery:
    """Start loading a stream into a versioned store (read it with ``read_latest``)."""
    use_rocksdb_state(df.sparkSession)
    return start_continuous(versioned_store_writer(df, store, mode), checkpoint, trigger)
