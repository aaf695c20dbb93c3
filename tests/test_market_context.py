"""Trades against quotes and later prices, missing ids, books, runs and candle history, on messages made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.records import T0, envelope, frames, records, ts
from tidemark.operators import backfill, book, history, impact, monitor
from tidemark.operators.asof import with_last_before
from tidemark.operators.decode import valid_trades
from tidemark.operators.ingest import split_malformed
from tidemark.sources import sinks as S


def trade(offset: int, t: int, p, q="1", id: int | None = None, symbol="AAA", m=True, partition=0, sent: int | None = None) -> tuple:
    data = {"p": p, "q": q, "T": T0 + t, "m": m} | ({} if id is None else {"a": id})
    return (symbol, envelope(symbol, f"{symbol.lower()}@aggTrade", data), "trade", partition, offset, T0 + (t if sent is None else sent))


def quote(offset: int, t: int, b, a, symbol="AAA", sent=0) -> tuple:
    return (symbol, envelope(symbol, f"{symbol.lower()}@bookTicker", {"E": T0 + t, "b": b, "a": a}), "other", 0, offset, T0 + sent)


@pytest.mark.parametrize("slice_ms", [7, 50, 10_000])
def test_last_before_equals_a_scan_of_all_offers(spark, slice_ms):
    pick = random.Random(slice_ms)
    offers = [("ab"[pick.random() < 0.2], pick.randint(-100, 900), i % 3, i) for i in range(150)]
    asks = [("abc"[pick.randint(0, 2)], pick.randint(-120, 1500), i) for i in range(200)]
    got = with_last_before(
        spark.createDataFrame(asks, "k string, at bigint, id int"), spark.createDataFrame(offers, "k string, at bigint, tie int, value int"),
        "k", "at", ["tie", "value"], ["value"], slice_ms,
    ).collect()
    want = {i: max(((t, tie, v) for k, t, tie, v in offers if k == key and t <= at), default=(0, 0, None))[2] for key, at, i in asks}
    assert {r.id: r.value for r in got} == want and len(got) == len(asks)


def test_a_trade_costs_its_distance_from_the_mid_price(spark):
    quotes = records(spark, [quote(1, 100, "99", "101"), quote(2, 100, 98, 100, sent=5), quote(3, 7_300_000, "0", "0"), quote(4, 50, "x", "1")])
    rows = [trade(0, 99, "5"), trade(1, 100, "100", m=False), trade(2, 7_200_000, 100), trade(3, 7_300_000, "1"), trade(4, 200, "99", m="no"), trade(5, 200, "1", symbol="ZZZ")]
    got = {r.offset: (r.bid, r.quote_age_ms, r.cost_bps) for r in impact.trade_quote_match(valid_trades(records(spark, rows)), quotes).collect()}
    bps = pytest.approx(10_000 / 99)
    assert got == {
        0: (None, None, None), 1: (98.0, 0, bps), 2: (98.0, 7_199_900, pytest.approx(-10_000 / 99)), 3: (0.0, 0, None), 4: (98.0, 100, None), 5: (None, None, None),
    }


def test_prices_after_a_whale_are_null_until_their_time_is_over(spark):
    rows = [trade(0, 0, "100", "200", m=False), trade(1, 60_000, "101"), trade(2, 60_000, "102"), trade(3, 60_001, "90"), trade(4, 300_000, "95")]
    (r,) = impact.whale_impact(valid_trades(records(spark, rows)), 20_000).collect()
    assert (r.notional, r.price_1m, r.move_1m_bps, r.price_5m, r.move_5m_bps) == (20_000.0, 102.0, 200.0, None, None)
    (r,) = impact.whale_impact(valid_trades(records(spark, [*rows, trade(5, 300_001, "1")])), 20_000).collect()
    assert (r.price_5m, r.move_5m_bps) == (95.0, -500.0)


def test_a_gap_across_blocks_is_one_range(spark):
    ids = [1, 2, 5, 9, 10, 35, 36, 60]
    rows = [trade(i, 10 * i, "1", id=i) for i in ids] + [trade(100, 5, "bad", id=5), trade(101, 0, "1"), trade(102, 0, "1", id=7, symbol="BBB")]
    got = {(r.first_missing_id, r.last_missing_id, r.missing): (r.before_ts, r.after_ts) for r in backfill.missing_ids(records(spark, rows).repartition(3), block=10).collect()}
    assert set(got) == {(3, 4, 2), (6, 8, 3), (11, 34, 24), (37, 59, 23)}
    assert got[3, 4, 2] == (ts(T0 + 20).replace(tzinfo=None), ts(T0 + 5).replace(tzinfo=None))


def _depth(offset: int, u: int, bids, asks, sent: int | None = None) -> tuple:
    return ("AAA", envelope("AAA", "aaa@depth@100ms", {"u": u, "b": bids, "a": asks}), "depth", 0, offset, T0 + (offset if sent is None else sent))


def test_shuffled_and_repeated_changes_give_the_same_book(spark):
    pick = random.Random(3)
    changes, standing = [], {}
    for u in range(60):
        side, price, quantity = pick.choice("ba"), pick.randint(1, 9), pick.choice([0, 0, 1, 2.5])
        standing[side, price] = (quantity, u)
        entry = [[f"{price}.0" if u % 2 else price, str(quantity)], ["-", "1"], [3]]
        changes.append(_depth(u, u, entry if side == "b" else None, entry if side == "a" else []))
    messages = changes + [(k, v, t, p, o + 1000, ms + 1000) for k, v, t, p, o, ms in changes[::3]]
    pick.shuffle(messages)
    got = book.standing_book(book.last_changes(book.level_changes(records(spark, messages)))).collect()
    want = {(side, price): v for (side, price), v in standing.items() if v[0]}
    assert {("ba"[r.side == "ask"], r.price): (r.quantity, r.update_id) for r in got} == want
    for side, best in (("bid", -1), ("ask", 1)):
        prices = [r.price for r in sorted((r for r in got if r.side == side), key=lambda r: r.rank)]
        assert prices == sorted(prices, key=lambda p: best * p)


def test_runs_end_at_a_silence_and_go_on_over_midnight(spark):
    day = 86_400_000
    times = [0, 400, 60_400, 120_401, day - 30_000, day - 1, day + 20_000, 3 * day, 3 * day]
    texts = ["{}", None, "[1]", "{} x", '{"a": 1}', '{"a', "{}", "{}", "{}"]
    got = monitor.collector_runs(frames(spark, [(f, T0 + t, i) for i, (f, t) in enumerate(zip(texts, times))]).repartition(4)).collect()
    runs = [(r.messages, r.malformed, r.duration_seconds, r.peak_rate) for r in sorted(got, key=lambda r: r.run_start)]
    assert runs == [(3, 2, 60.4, 2), (1, 1, 0.0, 1), (3, 1, 50.0, 1), (2, 0, 0.0, 2)]
    assert sum(r.messages for r in got) == len(times)


def test_text_after_a_json_value_is_malformed(spark):
    texts = ["{} x", "{}{}", "{}, 1", '{"a": 1} ', "[{}]", "{}] x", ""]
    got = split_malformed(frames(spark, [(t, T0, i) for i, t in enumerate(texts)]))
    assert {r.offset: r.reason for r in got.collect()} == {0: "not_json", 1: "not_json", 2: "not_json", 3: None, 4: "not_object", 5: "not_json", 6: "not_json"}


def _kline(offset: int, t: int, c, x=True, i="1m", **other) -> tuple:
    k = {"t": T0 + t, "s": "AAA", "i": i, "o": "1", "h": "9", "l": "1", "c": c, "v": "3", "x": x} | other
    return ("AAA", envelope("AAA", "aaa@kline_1m", {"k": k}), "kline", 0, offset, T0 + offset)


def test_history_prefers_the_exchange_counts_trades_once_and_fills_short_silences(spark, tmp_path):
    trades = [trade(0, 0, "5", id=1), trade(1, 0, "5", id=1, sent=9), trade(2, 10, "6", id=2), trade(3, 60_000, "7", id=3), trade(4, 600_000, "8", id=4), trade(5, 1, "1")]
    klines = [_kline(0, 60_000, "2"), _kline(1, 60_000, "3"), _kline(2, 60_000, "4", x=False), _kline(3, 0, "4", i="1M"), _kline(4, 0, "4", v=None)]
    build = lambda rows: history.candle_history(valid_trades(records(spark, rows)), records(spark, klines), "5 minutes")
    store = str(tmp_path / "store")

    def stored():
        rows = S.read_latest(spark, store, ["window_start", "symbol"], history.HISTORY_COLUMNS).collect()
        assert len({r.window_start for r in rows}) == len(rows)
        return {r.window_start.minute: (r.open, r.close, r.volume, r.source) for r in rows}

    S.replace_rows(build(trades), store)
    first = stored()
    assert first == {0: (5.0, 6.0, 2.0, "own"), 1: (1.0, 3.0, 3.0, "exchange"), 10: (8.0, 8.0, 1.0, "own")}
    S.replace_rows(build(trades), store)
    assert stored() == first
    S.replace_rows(build([*trades, trade(6, 240_000, "2", "4", id=5)]), store)
    assert stored() == first | {2: (3.0, 3.0, 0.0, "filled"), 3: (3.0, 3.0, 0.0, "filled"), 4: (2.0, 2.0, 4.0, "own")}


def test_records_land_in_the_folder_of_their_topic(spark, tmp_path):
    rows = spark.createDataFrame([("trade", "A", "1"), ("depth", "B", "2"), ("trade", None, "3")], "topic string, key string, value string")
    S.write_topics(S.to_records(rows, F.col("topic"), F.col("key"), F.col("value")), path=str(tmp_path / "topics"))
    got = spark.read.parquet(str(tmp_path / "topics" / "topic=trade")).collect()
    assert sorted((r.key and bytes(r.key), bytes(r.value)) for r in got if r.key) == [(b"A", b"1")] and len(got) == 2
    with pytest.raises(ValueError):
        S.write_topics(rows)
