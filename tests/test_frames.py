"""Frame handling: malformed frames, defaults, routing, subscriptions, decoding edges."""

from __future__ import annotations

import json

from tests.records import T0, envelope, frames, records
from tidemark.operators import decode as D
from tidemark.operators import ingest as I
from tidemark.operators import monitor as MON

# Made-up frames for the tests, including malformed ones.
FRAMES = [
    ('{"stream":"aaa@depth@100ms","data":{"b":[["1","2"]],"a":[]}}', 0, 0),
    ('{"stream":"aaa@trade","data":{"p":"1"}}', 10, 1),
    ('{"stream":"aaa@aggTrade","data":{"p":"1"}}', 20, 2),
    ('{"stream":"aaa@kline_1m","data":{"k":{}}}', 30, 3),
    ('{"stream":"aaa@kline_1M","data":{"k":{}}}', 40, 4),
    ('{"stream":"aaa@bookTicker","data":{"b":"1.5","B":"7"}}', 50, 5),
    ('{"stream":"aaa@markPrice@1s","data":{"p":"1"}}', 60, 6),
    ("{}", 70, 7),
    ("[1]", 80, 8),
    ('{"stream":"aaa@aggTrade","data":{"p":', 90, 9),
    (None, 100, 10),
    ("42", 110, 11),
    ('{"result":null,"id":3}', 120, 12),
    ('{"data":{"x":1}}', 130, 13),
]


def by_offset(df, col):
    return {r["offset"]: r[col] for r in df.collect()}


def test_reasons_partition_the_input(spark):
    got = I.split_malformed(frames(spark, FRAMES)).collect()
    reasons = {r.offset: r.reason for r in got}
    assert reasons[8] == "not_object" and reasons[11] == "not_object"
    assert reasons[9] == "not_json" and reasons[10] == "null"
    assert reasons[7] is None and reasons[12] is None
    assert len(got) == len(FRAMES)
    required = {r.offset: r.reason for r in I.split_malformed(frames(spark, FRAMES), ["stream", "data"]).collect()}
    assert required[7] == "missing:stream" and required[13] == "missing:stream" and required[12] == "missing:stream"


def test_routing_first_match_wins(spark):
    topics = by_offset(I.route_topics(frames(spark, FRAMES)), "topic")
    assert topics[0] == "depth" and topics[1] == "trade" and topics[2] == "trade"
    assert topics[3] == "kline" and topics[4] == "kline"
    assert topics[5] == "other" and topics[6] == "other" and topics[7] == "other"
    assert 8 not in topics and 9 not in topics


def test_unwrap_defaults(spark):
    got = {r.offset: (r.stream, r.data) for r in I.unwrap_frames(frames(spark, FRAMES)).collect()}
    assert got[7] == ("unknown", "{}")
    assert got[8] == (None, None) and got[9] == (None, None) and got[10] == (None, None)
    assert json.loads(got[0][1]) == {"b": [["1", "2"]], "a": []}


def test_empty_frame_wraps_as_unknown(spark):
    env = {r.offset: r for r in I.wrap_envelopes(frames(spark, FRAMES)).collect()}
    assert env[7].symbol == "UNKNOWN" and env[7].stream == "unknown" and env[7].data == "{}"
    assert env[0].symbol == "AAA" and env[0].ts == 0  # landed at epoch millisecond 0


def test_subscriptions_are_case_sensitive(spark):
    kept = sorted(by_offset(I.select_feeds(frames(spark, FRAMES), "depth_kline_trades"), "stream"))
    assert kept == [0, 2, 3]
    only = by_offset(I.select_feeds(frames(spark, FRAMES), ["kline_1M"], ["AAA"]), "stream")
    assert only == {4: "aaa@kline_1M"}


def test_rates_count_malformed_frames(spark):
    f = I.frame_feed(frames(spark, FRAMES))
    total = sum(r.messages for r in MON.message_rate(f, "1 minute").collect())
    assert total == len(FRAMES)
    summary = {r.feed: r for r in MON.run_summary(f).collect()}
    assert summary["depth@100ms"].mean_rate == 0.0
    assert summary[None].messages == 7


def test_depth_and_book_ticker_edges(spark):
    def rec(stream, data, offset):
        return ("AAA", envelope("AAA", stream, data), "depth", 0, offset, T0)

    recs = records(
        spark,
        [
            rec("aaa@depth@100ms", {"b": [], "a": [["2.5", "0"]], "T": T0}, 0),
            rec("aaa@depth@100ms", {"a": [[3, 1]], "T": T0}, 1),
            rec("aaa@depth@100ms", {"b": None, "a": "x"}, 2),
            rec("aaa@bookTicker", {"b": "1.5", "B": "7", "a": "1.6", "A": 9}, 3),
        ],
    )
    prices = {r.offset: (r.bid_price, r.ask_price) for r in D.depth_prices(recs).collect()}
    assert prices[0] == (None, 2.5) and prices[1] == (None, 3.0) and prices[2] == (None, None)
    counts = {r.offset: (r.bid_levels, r.ask_levels) for r in D.depth_level_counts(recs).collect()}
    assert counts == {0: (0, 1), 1: (0, 1), 2: (0, 0)}
    levels = D.depth_levels(recs).collect()
    assert sorted((r.offset, r.side, r.level, r.price, r.quantity) for r in levels) == [(0, "ask", 0, 2.5, 0.0), (1, "ask", 0, 3.0, 1.0)]
    book = D.book_tickers(recs).collect()
    assert [(r.bid_price, r.bid_qty, r.ask_price, r.ask_qty) for r in book] == [(1.5, 7.0, 1.6, 9.0)]


def test_closed_kline_defaults(spark):
    def rec(k, offset):
        return ("AAA", envelope("AAA", "aaa@kline_1m", {"k": k}), "kline", 0, offset, T0)

    recs = records(
        spark,
        [
            rec({"t": T0, "s": "AAA", "i": "1m", "o": "1", "x": True}, 0),
            rec({"t": T0, "s": "AAA", "i": "1m", "o": "1", "x": False}, 1),
            rec({"t": T0, "s": "AAA", "i": "1m", "o": "1"}, 2),
            rec({"t": T0, "s": "AAA", "i": "1M", "o": "1", "x": True}, 3),
        ],
    )
    closed = D.closed_klines(recs, "1m").collect()
    assert [(r.offset, r.open, r.volume, r.trades) for r in closed] == [(0, 1.0, 0.0, 0)]
    view = {r.offset: r.is_candle_closed for r in D.kline_view(recs).collect()}
    assert view == {0: True, 1: False, 2: None, 3: True}
    assert [r.offset for r in D.closed_klines(recs, "1M").collect()] == [3]


def test_good_and_bad_partition_the_frames(spark):
    good, bad = I.partition_frames(frames(spark, FRAMES))
    assert good.count() + bad.count() == len(FRAMES)
    assert sorted(r.offset for r in bad.collect()) == [8, 9, 10, 11]


def test_routing_with_a_topic_prefix(spark):
    topics = by_offset(I.route_topics(frames(spark, FRAMES), prefix="exchange-"), "topic")
    assert topics[0] == "exchange-depth" and topics[2] == "exchange-trade" and topics[5] == "exchange-other"
