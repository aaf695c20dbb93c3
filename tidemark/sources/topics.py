"""Reading broker topics and landed websocket frames.

A topic is read either from Kafka or from landed records with the same six
columns (``key, value, topic, partition, offset, timestamp``) stored as Parquet,
so every operator downstream sees one shape.  Streams from files use Spark's
file source; streams from Kafka use its connector with the same options the
batch path understands (start positions, records per trigger, data-loss
policy).
"""

from __future__ import annotations

import glob as _glob
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import path_exists

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("offset", T.LongType()),
    ]
)


def _stream_path(path: str) -> str:
    """Spark's file stream source wants a folder or a glob; make a single file a glob."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, _glob.escape(tail[:-1]) + "[" + tail[-1] + "]")
    return path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records as a batch DataFrame."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Landed websocket frames as a batch DataFrame."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def stream_frames(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed websocket frames as a stream."""
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def kafka_source_options(
    bootstrap: str,
    topic: str,
    start: str | dict[int, int] = "latest",
    max_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    extra: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to one topic.

    ``start`` is ``"earliest"``, ``"latest"`` or a map from partition to the first
    offset to read.  Missing offsets are skipped instead of failing the query
    unless ``fail_on_data_loss`` is set.  ``min_partitions`` splits the offset
    ranges of a few broker partitions into more Spark tasks, so decoding uses
    every core without a shuffle.
    """
    if isinstance(start, dict):
        starting = json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
    else:
        starting = start
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_per_trigger))
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    opts.update(extra or {})
    return opts


def read_topic(
    spark: SparkSession,
    bootstrap: str,
    topic: str,
    start: str | dict[int, int] = "latest",
    max_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of raw records."""
    opts = kafka_source_options(bootstrap, topic, start, max_per_trigger, fail_on_data_loss, min_partitions=min_partitions)
    return spark.readStream.format("kafka").options(**opts).load().select(*RECORD_COLUMNS)


def replay_topic(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """A topic's retained history as a batch DataFrame, from the earliest offsets."""
    opts = kafka_source_options(bootstrap, topic, "earliest")
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load().select(*RECORD_COLUMNS)


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's start, chosen by position only.

    ``positions`` has one row ``(topic, partition, first)`` per partition that
    doesn't start at its earliest record.
    """
    first = positions.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.col("first").alias("_first"))
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    joined = records.join(F.broadcast(first), same, "left")
    return joined.where("_first IS NULL OR offset >= _first").drop("_topic", "_partition", "_first")


def ends(records: DataFrame) -> DataFrame:
    """``(topic, partition, first)``: the position after the last record of every partition."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("first"))


def segment_records(records: DataFrame, out: str, max_records: int, stretches: int | None = None) -> str:
    """Land topics as Parquet segments of at most ``max_records`` records each.

    Segments are cut in (topic, partition, offset) order.  A file stream over the
    result with ``maxFilesPerTrigger=1`` then reads at most ``max_records``
    records per micro-batch, the file-based counterpart of Kafka's
    ``maxOffsetsPerTrigger``.  Called again, it adds only records after the last
    ones segmented.

    With ``stretches``, the records are cut into that many stretches of about
    equal size, each in a folder ``stretch=<number>`` for a stream of its own.
    A stretch without records has no folder.
    """
    spark, order = records.sparkSession, ["topic", "partition", "offset"]
    if path_exists(spark, out):
        records = from_positions(records, ends(read_records(spark, out)))
    if stretches:
        dealt = records.repartitionByRange(stretches, *order).withColumn("stretch", F.spark_partition_id())
        writer = dealt.sortWithinPartitions("stretch", *order).write.partitionBy("stretch")
    else:
        writer = records.repartitionByRange(*order).sortWithinPartitions(*order).write
    writer.mode("append").option("maxRecordsPerFile", int(max_records)).parquet(out)
    return out
