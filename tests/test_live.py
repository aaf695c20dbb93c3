"""Linked streams: stopped, restarted and fed while they run, on messages made up for these tests."""

from __future__ import annotations

import json
import time

import pytest

from tests.records import T0, agg_trade, frames, records
from tests.test_market_context import _depth, _kline, trade
from tidemark.plans import streams
from tidemark.sources import sinks as S
from tidemark.sources.topics import stream_records
from tidemark.streaming.runner import run_logged
from tidemark.streaming.service import CandleService

CANDLE = ["symbol", "open", "high", "low", "close", "volume", "trades_count"]


def land(df, folder) -> None:
    """Add the rows as one more file of a landed table."""
    df.coalesce(1).write.mode("append").parquet(str(folder))


def _frame(i: int) -> str | None:
    if i % 10 == 9:
        return [None, "[1]", '{"stream": "x'][i // 10 % 3]
    t = T0 + i * 7_000 % 180_000
    feeds = {"aggTrade": {"p": str(i % 13 + 1), "q": "0.5", "T": t}, "depth@100ms": {"b": [["1", "2"]], "a": []}, "kline_1m": {"k": {"t": t, "i": "1m", "c": "1"}}}
    feed = list(feeds)[min(i % 5, 2)] if i % 5 < 3 else "aggTrade"
    return json.dumps({"stream": f"{'ab'[i % 2]}@{feed}", "data": feeds[feed]})


def _wanted(n: int) -> set:
    minutes = {}
    for i in range(n):
        f = json.loads(_frame(i)) if i % 10 != 9 else {"stream": ""}
        if f["stream"].endswith("@aggTrade"):
            minutes.setdefault((f["data"]["T"] // 60_000, f["stream"][0].upper()), []).append((f["data"]["T"], i, float(f["data"]["p"])))
    out = set()
    for (_, symbol), rows in minutes.items():
        prices = [p for _, _, p in sorted(rows)]
        out.add((symbol, prices[0], max(prices), min(prices), prices[-1], len(prices) * 0.5, len(prices)))
    return out


def test_the_service_takes_up_frames_while_it_runs_and_after_a_restart(spark, tmp_path):
    landing, every = tmp_path / "frames", dict.fromkeys(("topics", "candles", "depth_prices", "klines"), "1 second")
    batch = lambda a, b: land(frames(spark, [(_frame(i), T0 + i, i) for i in range(a, b)]), landing)

    def wait_for(service: CandleService, n: int) -> None:
        end = time.time() + 90
        while time.time() < end:
            try:
                if {tuple(r[c] for c in CANDLE) for r in service.candles().collect()} == _wanted(n):
                    return
            except Exception as e:
                if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                    raise
            time.sleep(0.5)
        pytest.fail(f"the store never held the candles of {n} frames")

    batch(0, 40)
    service = CandleService(spark, str(landing), str(tmp_path / "work"), every)
    service.start()
    try:
        wait_for(service, 40)
        batch(40, 70)
        wait_for(service, 70)
    finally:
        service.stop()
    service.wait()
    batch(70, 100)
    again = CandleService(spark, str(landing), str(tmp_path / "work"), every)
    again.catch_up()
    assert {tuple(r[c] for c in CANDLE) for r in again.candles().collect()} == _wanted(100)

    topics = spark.read.parquet(str(tmp_path / "work" / "topics"))
    assert topics.count() == 100 and topics.select("offset").distinct().count() == 100
    set_aside = {r.offset: bytes(r.key) for r in topics.where("topic = 'quarantine'").collect()}
    assert set_aside == {i: [b"null", b"not_object", b"not_json"][i // 10 % 3] for i in range(9, 100, 10)}
    for view, feed in (("depth_prices", "depth"), ("klines", "kline")):
        assert spark.read.parquet(str(tmp_path / "work" / view)).count() == topics.where(f"topic = '{feed}'").count() > 0


def test_a_second_call_with_the_same_folder_reads_only_new_records(spark, tmp_path):
    table, work = tmp_path / "data" / "trade_records.parquet", str(tmp_path / "work")
    land(records(spark, [agg_trade("AAA", i, i, "1", "1") for i in range(5)]), table)
    assert streams.trade_candle_job(spark, str(tmp_path / "data"), work=work).first().trades_count == 5
    land(records(spark, [agg_trade("AAA", i, i, "1", "1") for i in range(5, 8)]), table)
    assert streams.trade_candle_job(spark, str(tmp_path / "data"), work=work).first().trades_count == 8
    offsets = [json.loads(line) for line in (tmp_path / "work" / "checkpoint" / "sources" / "0" / "1").read_text().splitlines()[1:]]
    assert len(offsets) == 1


def _four_topics(spark, data, offsets: range) -> None:
    for topic in ("trade", "depth", "kline", "other"):
        land(records(spark, [("K", b"v", topic, i % 2, i, T0 + i) for i in offsets]), data / f"{topic}_records.parquet")


def test_positions_replays_and_archives_cover_all_topics_and_resume(spark, tmp_path):
    data = tmp_path / "data"
    _four_topics(spark, data, range(10))
    start = {"trade": "latest", "depth": {0: 4}, "kline": "earliest"}
    works = [str(tmp_path / name) for name in ("read", "replay", "archive")]
    calls = [
        lambda: streams.read_topic_from_offsets(spark, str(data), start, works[0]),
        lambda: streams.replay_topic_capped(spark, str(data), 3, works[1]),
        lambda: streams.topic_archive_job(spark, str(data), works[2]),
    ]
    for new in (0, 4):
        if new:
            _four_topics(spark, data, range(10, 10 + new))
        read, replayed, archived = [sorted((r.topic, r.offset) for r in call().collect()) for call in calls]
        every = sorted((t, i) for t in ("trade", "depth", "kline", "other") for i in range(10 + new))
        assert replayed == every and archived == every
        assert read == [(t, i) for t, i in every if not (t == "trade" and i < 10) and not (t == "depth" and i in (0, 2))]


def test_a_capped_replay_runs_in_stretches_side_by_side(spark, tmp_path):
    data, work = tmp_path / "data", tmp_path / "work"
    _four_topics(spark, data, range(20))
    replayed = streams.replay_topic_capped(spark, str(data), 3, str(work))
    assert replayed.count() == replayed.select("topic", "offset").distinct().count() == 80
    batches = [len(list(c.glob("commits/[0-9]*"))) for c in (work / "checkpoint").iterdir()]
    segments = list((work / "segments").glob("stretch=*/*.parquet"))
    assert len(batches) > 1 and sum(batches) == len(segments) >= 27 and max(batches) <= 10
    assert max(spark.read.parquet(str(s)).count() for s in segments) == 3


def test_every_micro_batch_of_a_long_run_is_reported(spark, tmp_path):
    for i in range(130):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{i}.txt").write_text("a\nb\n")
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(str(tmp_path / "in"))
    writer = stream.writeStream.foreachBatch(lambda batch, i: batch.collect())
    assert run_logged(spark, writer, str(tmp_path / "checkpoint")) == [(i, 2) for i in range(130)]


def test_the_console_shows_the_first_rows_in_full(spark, tmp_path, capsys):
    land(records(spark, [agg_trade("A" * 40, i, i, "1", "1") for i in range(5)]), tmp_path / "in")
    run_logged(spark, S.console_writer(stream_records(spark, str(tmp_path / "in")).selectExpr("cast(key as string)"), rows=3), str(tmp_path / "checkpoint"))
    out = capsys.readouterr().out
    assert "Batch: 0" in out and out.count("A" * 40) == 3 and "only showing top 3 rows" in out


def test_the_order_book_follows_changes_and_ignores_late_ones(spark, tmp_path):
    data, work = tmp_path / "data", str(tmp_path / "work")
    levels = lambda: [(r.side, r["rank"], r.price, r.quantity) for r in streams.order_book_job(spark, str(data), work=work).orderBy("side", "rank").collect()]
    land(records(spark, [_depth(0, 10, [["5", "1"], ["6", "1"]], [["7", "2"]]), _depth(1, 12, [["6", "0"]], None)]), data / "depth_records.parquet")
    assert levels() == [("ask", 1, 7.0, 2.0), ("bid", 1, 5.0, 1.0)]
    land(records(spark, [_depth(2, 10, [["5", "1"], ["6", "1"]], [["7", "2"]]), _depth(3, 13, [["5.5", "3"]], [])]), data / "depth_records.parquet")
    assert levels() == [("ask", 1, 7.0, 2.0), ("bid", 1, 5.5, 3.0), ("bid", 2, 5.0, 1.0)]


def test_a_resent_trade_counts_once_and_is_forgotten_in_time(spark, tmp_path):
    data, work = tmp_path / "data", str(tmp_path / "work")
    ids = lambda: sorted(r.trade_id for r in streams.clean_trade_feed_job(spark, str(data), "10 minutes", work).collect())
    table = data / "trade_records.parquet"
    land(records(spark, [trade(0, 0, "1", id=1), trade(1, 0, "1", id=1, sent=1000), trade(2, 0, "1", id=2, sent=2000), trade(3, 0, "1")]), table)
    assert ids() == [1, 2]
    land(records(spark, [trade(4, 0, "1", id=2, sent=500_000), trade(5, 0, "1", id=3, sent=500_000)]), table)
    assert ids() == [1, 2, 3]
    land(records(spark, [trade(6, 0, "1", id=4, sent=5_000_000)]), table)
    assert ids() == [1, 2, 3, 4]
    land(records(spark, [trade(7, 0, "1", id=1, sent=5_001_000), trade(8, 0, "1", id=4, sent=5_001_000)]), table)
    assert ids() == [1, 1, 2, 3, 4]


def test_an_hour_is_built_again_when_one_of_its_minutes_changes(spark, tmp_path):
    data, work = tmp_path / "data", str(tmp_path / "work")
    hours = lambda: {r.window_start.hour: r for r in streams.hourly_volatility_job(spark, str(data), work=work).collect()}
    land(records(spark, [trade(0, 0, "1"), trade(1, 120_000, "2"), trade(2, 3_600_000, "5")]), data / "trade_records.parquet")
    first = hours()
    assert first[0].volatility == pytest.approx(0.6931471805599453) and first[1].volatility == 0.0
    land(records(spark, [trade(3, 60_000, "2"), trade(4, 130_000, "4")]), data / "trade_records.parquet")
    again = hours()
    assert (again[0].open, again[0].close, again[0].volume, again[0].active_minutes) == (1.0, 4.0, 4.0, 3)
    assert again[0].volatility == pytest.approx((2 * 0.6931471805599453**2) ** 0.5) and again[1] == first[1]


def test_every_settled_minute_gets_one_final_verdict(spark, tmp_path):
    data, work = tmp_path / "data", str(tmp_path / "work")
    candle = lambda offset, minute, c, **k: _kline(offset, minute * 60_000, c, o=c, h=c, l=c, v="1", **k)
    verdicts = lambda: sorted((r.window_start.minute, r.status) for r in streams.live_reconciliation_job(spark, str(data), "2 minutes", work).collect())
    land(records(spark, [trade(0, 0, "5"), trade(1, 60_000, "5"), trade(2, 180_000, "5"), trade(3, 420_000, "5")]), data / "trade_records.parquet")
    land(records(spark, [candle(0, 0, "5"), candle(1, 1, "6"), candle(2, 2, "5"), candle(3, 7, "5")]), data / "kline_records.parquet")
    settled = [(0, "match"), (1, "mismatch"), (2, "missing_derived"), (3, "missing_exchange")]
    assert verdicts() == settled
    land(records(spark, [trade(4, 61_000, "6"), trade(5, 1_200_000, "5")]), data / "trade_records.parquet")
    land(records(spark, [candle(4, 3, "5"), candle(5, 20, "5")]), data / "kline_records.parquet")
    assert verdicts() == [*settled, (7, "match")]
