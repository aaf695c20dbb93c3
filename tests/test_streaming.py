"""Streams equal batches; restarts lose and repeat nothing; late rows and watermarks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.records import agg_trade, records
from tests.test_candles import GOLDEN, minute
from tidemark.operators import candles as C
from tidemark.operators import decode as D
from tidemark.sources import sinks as S
from tidemark.sources.topics import segment_records, stream_records
from tidemark.streaming import jobs as JOBS
from tidemark.streaming.runner import progress_rows, run_until_caught_up


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tidemark-stream-test-")


def land(spark, rows, folder):
    """Write records as one more Parquet file in a landing folder."""
    records(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def golden_rows(offsets):
    return [agg_trade(s, o, t, p, q) for s, o, t, p, q in GOLDEN if o in offsets]


def candle_store(spark, work, watermark=None, mode="update"):
    src = os.path.join(work, "landing")
    stream = JOBS.candle_stream(stream_records(spark, src), watermark=watermark)
    if mode == "update":
        writer = S.versioned_store_writer(stream, os.path.join(work, "store"))
    else:
        writer = S.file_sink_writer(stream, os.path.join(work, "store"))
    return run_until_caught_up(writer, os.path.join(work, "checkpoint"))


def latest(spark, work):
    return {
        (r.window_start.replace(tzinfo=None), r.symbol): r
        for r in S.read_latest(spark, os.path.join(work, "store"), ["window_start", "symbol"], C.CANDLE_COLUMNS).collect()
    }


def test_update_mode_revises_a_candle_on_restart(spark, work):
    land(spark, golden_rows(range(8)), os.path.join(work, "landing"))
    candle_store(spark, work)
    first = latest(spark, work)
    assert len(first) == 4
    a = first[(minute(0), "AAA")]
    assert (a.low, a.volume, a.trades_count) == (99.0, 6.0, 5)
    land(spark, golden_rows([8, 9, 10]), os.path.join(work, "landing"))
    q = candle_store(spark, work)
    assert [n for _, n in progress_rows(q)] == [3]
    second = latest(spark, work)
    a = second[(minute(0), "AAA")]
    assert (a.low, a.volume, a.trades_count) == (98.0, 7.0, 6)
    assert {k: tuple(v) for k, v in second.items() if k != (minute(0), "AAA")} == {
        k: tuple(v) for k, v in first.items() if k != (minute(0), "AAA")
    }


def test_watermark_drops_a_late_trade_in_a_later_run(spark, work):
    land(spark, golden_rows(range(8)), os.path.join(work, "landing"))
    candle_store(spark, work, watermark="10 seconds")
    land(spark, golden_rows([8]), os.path.join(work, "landing"))
    q = candle_store(spark, work, watermark="10 seconds")
    dropped = sum(
        int(op.get("numRowsDroppedByWatermark", 0)) for p in q.recentProgress for op in p.get("stateOperators", [])
    )
    assert dropped == 1
    a = latest(spark, work)[(minute(0), "AAA")]
    assert (a.low, a.trades_count) == (99.0, 5)


def test_append_mode_withholds_the_open_window(spark, work):
    land(spark, golden_rows(range(8)), os.path.join(work, "landing"))
    candle_store(spark, work, watermark="10 seconds", mode="append")
    got = {(r.window_start.replace(tzinfo=None), r.symbol) for r in spark.read.parquet(os.path.join(work, "store")).collect()}
    assert got == {(minute(0), "AAA"), (minute(1), "AAA"), (minute(0), "BBB")}


def test_stream_equals_batch_on_real_tables(spark, sf01):
    from tidemark.plans.streams import trade_candle_job
    from tidemark.plans.trades import candles_1m

    stream = trade_candle_job(spark, sf01)
    batch = candles_1m(spark, sf01)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_replay_caps_every_micro_batch(spark, sf001, work):
    recs = spark.read.parquet(os.path.join(sf001, "trade_records.parquet"))
    segs = segment_records(recs, os.path.join(work, "segments"), 200)
    out = os.path.join(work, "out")
    q = run_until_caught_up(S.file_sink_writer(stream_records(spark, segs, 1), out), os.path.join(work, "cp"))
    sizes = [n for _, n in progress_rows(q)]
    assert max(sizes) <= 200 and sum(sizes) == recs.count()
    again = run_until_caught_up(S.file_sink_writer(stream_records(spark, segs, 1), out), os.path.join(work, "cp"))
    assert sum(n for _, n in progress_rows(again)) == 0
    assert spark.read.parquet(out).count() == recs.count()


def test_archive_rerun_adds_nothing(spark, sf001, work):
    path = os.path.join(sf001, "depth_records.parquet")
    archive = os.path.join(work, "archive")
    JOBS.run_archive(stream_records(spark, path), archive, os.path.join(work, "cp1"))
    n = spark.read.parquet(archive).count()
    JOBS.run_archive(stream_records(spark, path), archive, os.path.join(work, "cp2"))
    assert spark.read.parquet(archive).count() == n == spark.read.parquet(path).count()


def test_replayed_batch_replaces_its_own_output(spark, work):
    store = os.path.join(work, "store")
    batch = records(spark, golden_rows(range(8)))
    candles = C.candles(D.valid_trades(batch))
    S.write_batch_version(candles, 0, store)
    S.write_batch_version(candles, 0, store)
    assert spark.read.parquet(store).count() == candles.count()


def test_read_from_positions(spark, sf001):
    from tidemark.plans.streams import read_topic_from_offsets

    allrecs = spark.read.parquet(os.path.join(sf001, "trade_records.parquet"))
    topics = ["trade", "depth", "kline", "other"]
    assert read_topic_from_offsets(spark, sf001, start=dict.fromkeys(topics, "latest")).count() == 0
    got = read_topic_from_offsets(spark, sf001, start=dict.fromkeys(topics[1:], "latest") | {"trade": {0: 100}})
    want = allrecs.filter((F.col("partition") != 0) | (F.col("offset") >= 100))
    assert got.count() == want.count()


def test_many_micro_batches_equal_the_batch_result(spark, sf01, work):
    from tidemark.plans.tables import records as landed
    from tidemark.plans.trades import candles_1m

    recs = landed(spark, sf01, "trade_records")
    segments = segment_records(recs, os.path.join(work, "segments"), 2000)
    stream = JOBS.candle_stream(stream_records(spark, segments, max_files_per_trigger=1))
    store = os.path.join(work, "store")
    q = run_until_caught_up(S.versioned_store_writer(stream, store), os.path.join(work, "cp"))
    assert len(progress_rows(q)) > 3
    got = S.read_latest(spark, store, ["window_start", "symbol"], C.CANDLE_COLUMNS)
    want = candles_1m(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_append_with_watermark_emits_exactly_the_closed_windows(spark, sf01):
    from tidemark.plans.streams import candles_append_watermark
    from tidemark.plans.tables import records as landed
    from tidemark.plans.trades import candles_1m

    got = candles_append_watermark(spark, sf01, watermark="10 minutes")
    latest = D.valid_trades(landed(spark, sf01, "trade_records")).agg(F.max("event_ts")).first()[0]
    cutoff = F.lit(latest) - F.expr("INTERVAL 10 MINUTES")
    want = candles_1m(spark, sf01).filter(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= cutoff)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compacted_store_reads_the_same(spark, sf01, work):
    from tidemark.plans.tables import records as landed

    recs = landed(spark, sf01, "trade_records")
    landing = os.path.join(work, "landing")
    store = os.path.join(work, "store")
    keys = ["window_start", "symbol"]

    def run():
        stream = JOBS.candle_stream(stream_records(spark, landing, max_files_per_trigger=1))
        run_until_caught_up(S.versioned_store_writer(stream, store), os.path.join(work, "cp"))

    recs.filter(F.col("offset") % 2 == 0).repartition(3).write.parquet(landing)
    run()
    snapshot = os.path.join(work, "snap")
    upto = S.compact_store(spark, store, keys, C.CANDLE_COLUMNS, snapshot)
    recs.filter(F.col("offset") % 2 == 1).repartition(3).write.mode("append").parquet(landing)
    run()
    full = S.read_latest(spark, store, keys, C.CANDLE_COLUMNS)
    compacted = S.read_latest(spark, store, keys, C.CANDLE_COLUMNS, snapshot=snapshot)
    assert upto >= 1 and spark.read.parquet(store).agg(F.max("batch_id")).first()[0] > upto
    assert compacted.exceptAll(full).count() == 0 and full.exceptAll(compacted).count() == 0


def test_archive_restarts_over_a_folder_without_data_files(spark, tmp_path):
    """A crash in the first write leaves only a temporary folder behind."""
    import datetime as dt

    from tidemark.streaming.jobs import archive_batch

    archive = tmp_path / "archive"
    (archive / "_temporary").mkdir(parents=True)
    rows = [("trade", dt.date(2025, 3, 1), 0, i, b"x") for i in range(5)]
    batch = spark.createDataFrame(rows, "topic string, record_date date, partition int, offset long, value binary")
    archive_batch(batch, 0, str(archive))
    archive_batch(batch, 1, str(archive))
    assert spark.read.parquet(str(archive)).count() == 5


def test_row_by_row_streams_read_without_a_shuffle(spark, sf01):
    from tidemark.operators.decode import depth_prices
    from tidemark.plans.streams import _stream

    query = depth_prices(_stream(spark, sf01, "depth_records"))
    assert "Repartition" not in query._jdf.queryExecution().analyzed().toString()
