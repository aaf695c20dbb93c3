"""Frames routed into topics decode back to the same envelopes; console output runs."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.test_frames import FRAMES
from tests.records import frames
from tidemark.operators import decode as D
from tidemark.sources.topics import RECORD_SCHEMA, stream_frames
from tidemark.streaming import jobs as JOBS


def test_ingested_records_decode_to_the_original_payloads(spark):
    work = tempfile.mkdtemp(prefix="tidemark-ingest-test-")
    landing = os.path.join(work, "frames")
    frames(spark, FRAMES).coalesce(1).write.parquet(landing)
    out = os.path.join(work, "out")
    JOBS.run_frame_ingest(stream_frames(spark, landing), out, os.path.join(work, "cp"))

    quarantined = {r.offset: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantined == {8: "not_object", 9: "not_json", 10: "null", 11: "not_object"}

    topics = spark.read.parquet(os.path.join(out, "topics"))
    as_records = topics.select(
        F.col("key"), F.col("value"), F.col("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields])
    decoded = D.envelopes(as_records).select(
        "topic", "symbol", "stream", F.col("key").cast("string").alias("key_text"),
        F.to_json(F.try_variant_get("env", "$.data", "variant")).alias("data"),
    ).collect()
    originals = {}
    for text, _, offset in FRAMES:
        try:
            doc = json.loads(text) if text is not None else None
        except json.JSONDecodeError:
            continue
        if isinstance(doc, dict):
            originals[offset] = doc
    assert len(decoded) == len(originals)
    want = sorted(
        (d.get("stream", "unknown"), json.dumps(d.get("data", {}), sort_keys=True)) for d in originals.values()
    )
    got = sorted((r.stream, json.dumps(json.loads(r.data), sort_keys=True)) for r in decoded)
    assert got == want
    assert all(r.key_text == r.symbol for r in decoded)
    assert {r.topic for r in decoded if r.stream == "aaa@aggTrade"} == {"trade"}


def test_console_sink_prints_every_batch(spark, sf001):
    from tidemark.plans.streams import console_sink

    batches = console_sink(spark, sf001).collect()
    assert {r.view for r in batches} == {"trades", "depth_prices", "klines"}
    for view, table in (("klines", "kline_records"), ("depth_prices", "depth_records")):
        assert sum(r.printed_rows for r in batches if r.view == view) == spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).count()
