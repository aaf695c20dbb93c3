"""Candles from hand-built trades: disorder, ties, boundaries, bad fields, rollups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.records import T0, agg_trade, records, ts
from tidemark.operators import candles as C
from tidemark.operators import decode as D
from tidemark.operators import whales as W

# Offsets 0-10: arrival order differs from trade time, two trades tie on the
# last millisecond of a minute, one sits on the minute boundary, one is late,
# one has a price that is not a number and one has no trade time.
GOLDEN = [
    ("AAA", 0, 5000, "101.00", "1.000"),
    ("AAA", 1, 1000, "100.00", "2.000"),
    ("AAA", 2, 30000, "105.00", "0.500"),
    ("AAA", 3, 59999, "99.00", "1.500"),
    ("AAA", 4, 59999, "102.00", "1.000"),
    ("AAA", 5, 60000, "103.00", "3.000"),
    ("BBB", 6, 10000, "10.00", "1000.000"),
    ("AAA", 7, 180000, "104.00", "1.000"),
    ("AAA", 8, 20000, "98.00", "1.000"),
    ("AAA", 9, 40000, "oops", "1.000"),
    ("AAA", 10, None, "100.00", "1.000"),
]


@pytest.fixture()
def golden(spark):
    return records(spark, [agg_trade(s, o, t, p, q) for s, o, t, p, q in GOLDEN])


def minute(n: int) -> dt.datetime:
    return ts(T0 + n * 60_000).replace(tzinfo=None)


def rows_by_key(df):
    out = {}
    for r in df.collect():
        out[(r["window_start"].replace(tzinfo=None), r["symbol"])] = r
    return out


def test_golden_candles_by_trade_time(spark, golden):
    got = rows_by_key(C.as_double(C.candles(D.valid_trades(golden)), ["open", "high", "low", "close", "volume"]))
    assert set(got) == {(minute(0), "AAA"), (minute(1), "AAA"), (minute(3), "AAA"), (minute(0), "BBB")}
    a = got[(minute(0), "AAA")]
    assert (a.open, a.high, a.low, a.close, a.volume, a.trades_count) == (100.0, 105.0, 98.0, 102.0, 7.0, 6)
    assert tuple(got[(minute(1), "AAA")])[2:] == (103.0, 103.0, 103.0, 103.0, 3.0, 1)
    assert tuple(got[(minute(3), "AAA")])[2:] == (104.0, 104.0, 104.0, 104.0, 1.0, 1)
    assert tuple(got[(minute(0), "BBB")])[2:] == (10.0, 10.0, 10.0, 10.0, 1000.0, 1)


def test_golden_candles_by_arrival(spark, golden):
    got = rows_by_key(C.candles(D.valid_trades(golden), order="arrival"))
    a = got[(minute(0), "AAA")]
    assert (a.open, a.close) == (101.0, 98.0)


def test_input_order_and_partitioning_do_not_matter(spark, golden):
    base = sorted(map(tuple, C.candles(D.valid_trades(golden)).collect()))
    shuffled = golden.repartition(7).orderBy(F.rand(seed=3))
    again = sorted(map(tuple, C.candles(D.valid_trades(shuffled)).collect()))
    assert base == again


def test_bare_numbers_and_texts_decode_alike(spark):
    rows = [agg_trade("CCC", 0, 0, "1.5", "2"), agg_trade("CCC", 1, 1, 1.5, 2)]
    t = D.valid_trades(records(spark, rows)).select("price", "quantity").collect()
    assert [tuple(r) for r in t] == [(1.5, 2.0), (1.5, 2.0)]


@pytest.mark.parametrize("bad", ["", "NaN", "-", "1.2.3", "Infinity", True])
def test_bad_prices_are_skipped(spark, bad):
    rows = [agg_trade("CCC", 0, 0, bad, "1")]
    assert D.valid_trades(records(spark, rows)).count() == 0
    decoded = D.agg_trades(records(spark, rows)).collect()
    assert len(decoded) == 1 and decoded[0]["price"] is None


def test_rollup_equals_direct(spark, golden):
    trades = D.valid_trades(golden)
    rolled = C.rollup_candles(C.candles(trades, "1m"), ["5m", "1h", "1d", "1w", "1M"])
    for interval in ["5m", "1h", "1d", "1w", "1M"]:
        direct = sorted(map(tuple, C.candles(trades, interval).collect()))
        r = sorted(map(tuple, rolled.filter(F.col("interval") == interval).drop("interval").collect()))
        assert r == direct, interval


def test_week_starts_monday_and_month_is_calendar(spark):
    # 2024-01-03 is a Wednesday; its week starts Monday 2024-01-01; 2024-02-29 is in February.
    rows = [agg_trade("DDD", 0, 2 * 86_400_000, "1", "1"), agg_trade("DDD", 1, 59 * 86_400_000, "1", "1")]
    trades = D.valid_trades(records(spark, rows))
    weeks = sorted(r.window_start.replace(tzinfo=None) for r in C.candles(trades, "1w").collect())
    months = sorted(r.window_start.replace(tzinfo=None) for r in C.candles(trades, "1M").collect())
    assert weeks[0] == dt.datetime(2024, 1, 1)
    assert weeks[1].weekday() == 0
    assert months == [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]


def test_candle_laws_hold_on_real_tables(spark, sf01):
    from tidemark.plans.trades import candles_1m

    c = candles_1m(spark, sf01)
    broken = c.filter((F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close")))
    assert broken.count() == 0


def test_whale_threshold_is_inclusive(spark, golden):
    w = W.whale_trades(D.valid_trades(golden), 10_000.0).select("symbol", "notional").collect()
    assert [(r.symbol, r.notional) for r in w] == [("BBB", 10_000.0)]
    assert W.whale_trades(D.valid_trades(golden), None, None).count() == 0
    by_qty = W.whale_trades(D.valid_trades(golden), None, 3.0).select("offset").collect()
    assert sorted(r.offset for r in by_qty) == [5, 6]


def test_volume_is_conserved_on_real_tables(spark, sf01):
    from tidemark.plans.tables import records

    trades = D.valid_trades(records(spark, sf01, "trade_records"))
    total = trades.agg(F.sum("quantity_dec")).first()[0]
    candles = C.candles(trades).agg(F.sum("volume"), F.sum("trades_count")).first()
    assert candles[0] == total
    assert candles[1] == trades.count()


def test_multi_interval_nests_on_real_tables(spark, sf01):
    from tidemark.plans.trades import multi_interval_candles

    m = multi_interval_candles(spark, sf01)
    per_interval = {r.interval: (r.n, r.v) for r in m.groupBy("interval").agg(F.sum("trades_count").alias("n"), F.sum("volume").alias("v")).collect()}
    counts = {n for n, _ in per_interval.values()}
    assert len(per_interval) == 15 and len(counts) == 1


def test_non_json_spellings_are_unparseable(spark):
    # Made-up messages in spellings some parsers accept but JSON does not.
    from tests.records import T0

    bad = [
        b"{'symbol':'AAA','stream':'aaa@aggTrade','data':{'p':'1','q':'1','T':1}}",
        b'{"symbol":"AAA","stream":"aaa@aggTrade","data":{"p":NaN,"q":"1","T":1}}',
    ]
    rows = [("AAA", v, "trade", 0, i, T0) for i, v in enumerate(bad)]
    recs = records(spark, rows)
    assert D.agg_trades(recs).count() == 0
    assert D.valid_trades(recs).count() == 0


def test_whale_volume_windows_nest(spark, sf01):
    from tidemark.plans.tables import records

    trades = D.valid_trades(records(spark, sf01, "trade_records"))
    five = W.whale_volume(trades, "5m").groupBy("symbol").agg(F.sum("whale_trades").alias("n"), F.sum("whale_notional").alias("v"))
    one = W.whale_volume(trades, "1m").groupBy("symbol").agg(F.sum("whale_trades").alias("n"), F.sum("whale_notional").alias("v"))
    a = {r.symbol: (r.n, r.v) for r in five.collect()}
    b = {r.symbol: (r.n, r.v) for r in one.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and abs(a[k][1] - b[k][1]) <= 1e-9 * max(1.0, abs(b[k][1]))
