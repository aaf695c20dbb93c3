"""Sinks: console, idempotent versioned store, Parquet archive, topics.

The versioned store is how update-mode results (candles that are revised as
trades arrive) land in files: every micro-batch is written to its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces exactly its own output, and readers keep the newest version of each
key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.session import path_exists


def console_writer(df: DataFrame, mode: str = "append", rows: int = 20, printed: list[tuple[int, int]] | None = None) -> DataStreamWriter:
    """A stream writer that prints the size and the first ``rows`` rows of every micro-batch with full column width.

    Only the printed rows reach the driver.  ``printed`` collects the id and size of every micro-batch.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            n = batch.count()
            print(f"Batch: {batch_id}, {n} rows")
            batch.show(rows, truncate=False)
        finally:
            batch.unpersist()
        if printed is not None:
            printed.append((batch_id, n))

    return df.writeStream.outputMode(mode).foreachBatch(show)


def write_batch_version(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of it."""
    batch.write.mode("overwrite").parquet(os.path.join(store, f"batch_id={batch_id}"))


def replace_rows(df: DataFrame, store: str) -> int:
    """Add ``df`` to a versioned store as its newest version; its rows stand in for older ones of the same key.

    Returns the version's id.  One process may write to a store at a time.
    """
    spark = df.sparkSession
    last = spark.read.parquet(store).agg(F.max("batch_id")).first()[0] if path_exists(spark, store) else None
    version = 0 if last is None else int(last) + 1
    write_batch_version(df, version, store)
    return version


def versioned_store_writer(df: DataFrame, store: str, mode: str = "update") -> DataStreamWriter:
    """A stream writer that lands each micro-batch under ``store/batch_id=N``."""
    return df.writeStream.outputMode(mode).foreachBatch(lambda b, i: write_batch_version(b, i, store))


def _versions(spark: SparkSession, store: str, columns: list[str], snapshot: str | None, upto: int | None = None) -> DataFrame:
    """Stored versions (``columns`` plus ``batch_id``), newest batch last.

    With a ``snapshot``, only the store's batches after it are read (partition
    pruning on ``batch_id``); with ``upto``, none after that batch.
    """
    stored = spark.read.parquet(store).select(*columns, "batch_id")
    if upto is not None:
        stored = stored.filter(F.col("batch_id") <= F.lit(upto))
    if snapshot is None:
        return stored
    base = spark.read.parquet(snapshot).select(*columns, "batch_id")
    since = base.agg(F.max("batch_id")).first()[0]
    if since is None:
        return stored
    return base.unionByName(stored.filter(F.col("batch_id") > F.lit(since)))


def _newest(versions: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    values = [c for c in columns if c not in keys]
    return versions.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values]).select(*columns)


def read_latest(spark: SparkSession, store: str, keys: list[str], columns: list[str], snapshot: str | None = None) -> DataFrame:
    """The newest version of each key in a versioned store.

    One hash aggregation: every value column is ``max_by(column, batch_id)``;
    a key appears at most once per batch, so the newest batch decides.  With a
    ``snapshot`` written by :func:`compact_store`, the snapshot stands in for
    every batch it covers.
    """
    return _newest(_versions(spark, store, columns, snapshot), keys, columns)


def compact_store(spark: SparkSession, store: str, keys: list[str], columns: list[str], target: str, snapshot: str | None = None) -> int:
    """Write the newest version of every key, up to the store's last batch, to ``target``.

    ``target`` is a new location and nothing is removed from ``store``, so a
    stream can keep writing while this runs.  Readers then pass ``target`` as
    the snapshot to :func:`read_latest` and read only the batches after it.
    Returns the last batch id the snapshot covers.
    """
    upto = int(spark.read.parquet(store).agg(F.max("batch_id")).first()[0])
    latest = _newest(_versions(spark, store, columns, snapshot, upto), keys, columns)
    latest.write.mode("errorifexists").parquet(os.path.join(target, f"batch_id={upto}"))
    return upto


def file_sink_writer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataStreamWriter:
    """An exactly-once append-mode Parquet sink (Spark's file sink keeps a commit log)."""
    w = df.writeStream.outputMode("append").format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def to_records(envelopes: DataFrame, topic: Column, key: Column, value: Column) -> DataFrame:
    """Shape rows as broker records: ``topic``, binary ``key`` and JSON ``value``."""
    return envelopes.select(
        topic.alias("topic"),
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def kafka_sink_options(bootstrap: str, checkpoint: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for writing records to Kafka with all acks and gzip batches."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "kafka.acks": "all",
        "kafka.compression.type": "gzip",
        "kafka.retries": "3",
        "kafka.batch.size": "32768",
        "kafka.linger.ms": "10",
        "checkpointLocation": checkpoint,
    }
    opts.update(extra or {})
    return opts


def write_topics(records: DataFrame, bootstrap: str | None = None, path: str | None = None) -> None:
    """Write broker-shaped rows (``topic, key, value``) to their topics.

    With ``bootstrap`` the rows go to Kafka, each to the topic in its ``topic``
    column, with all acknowledgements and gzip batches.  With ``path`` they are
    landed as Parquet partitioned by topic, the layout the readers here expect.
    """
    if (bootstrap is None) == (path is None):
        raise ValueError("give exactly one of bootstrap or path")
    if bootstrap is not None:
        opts = kafka_sink_options(bootstrap, checkpoint="")
        opts.pop("checkpointLocation")
        records.select("topic", "key", "value").write.format("kafka").options(**opts).save()
    else:
        records.write.mode("append").partitionBy("topic").parquet(path)


def jdbc_store_writer(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "update") -> DataStreamWriter:
    """Stream writer appending every micro-batch to a JDBC table with its ``batch_id``.

    A JDBC append is at-least-once when a batch is replayed, so each row carries
    the batch id and readers keep the newest version per key (as
    :func:`read_latest` does for the Parquet store).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.jdbc(url, table, mode="append", properties=properties or {})

    return df.writeStream.outputMode(mode).foreachBatch(write)
