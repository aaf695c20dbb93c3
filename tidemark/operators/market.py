"""Per-minute and per-day market views built from the decoded feeds.

"Latest" values follow the exchange's event time ``E`` and break ties by broker
time, partition and offset, so a late message never replaces a newer one.
That four-part order does not fit a single packed key, so those aggregates
order by a struct; Spark still combines them per input partition before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.order import event_order_key
from tidemark.functions.time import floor_ts, ms_to_ts, utc_date
from tidemark.operators.decode import ENV, envelopes, num, other_messages

MINUTE_US = 60_000_000


def latest_order(e_ms: str = "e_ms") -> Column:
    """Struct order: event time E, then broker time, then partition, then offset."""
    return F.struct(F.col(e_ms), F.col("timestamp"), F.col("partition"), F.col("offset"))


def _events(records: DataFrame, feeds: tuple[str, ...], **fields: Column) -> DataFrame:
    """Other-topic messages of the given feeds with a text symbol and an integer ``E``.

    Adds ``e_ts`` and the given ``fields`` (expressions over the text members of
    :func:`tidemark.operators.decode.other_messages`).
    """
    e = other_messages(records, feeds).filter(F.col("symbol").isNotNull() & F.col("e_ms").isNotNull())
    return e.select("*", ms_to_ts(F.col("e_ms")).alias("e_ts"), *[c.alias(n) for n, c in fields.items()])


def quote_spread_minutes(records: DataFrame) -> DataFrame:
    """Per symbol and minute of E: quote count, spread statistics and closing quote."""
    e = _events(records, ("bookTicker",), bid_price=num("bid"), ask_price=num("ask"))
    e = e.drop("bid", "ask").withColumnRenamed("bid_price", "bid").withColumnRenamed("ask_price", "ask")
    q = e.filter(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    q = q.withColumn("spread", F.col("ask") - F.col("bid")).withColumn("o", latest_order())
    return q.groupBy(floor_ts(F.col("e_ts"), MINUTE_US).alias("window_start"), "symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.avg("spread").alias("avg_spread"),
        F.max_by("bid", "o").alias("last_bid"),
        F.max_by("ask", "o").alias("last_ask"),
    )


def liquidation_volume(records: DataFrame) -> DataFrame:
    """Liquidated orders, quantity and notional per symbol, minute of E and side."""
    e = _events(
        records,
        ("forceOrder",),
        side=J.text("order", "$.S"),
        q=J.number("order", "$.q"),
        p=J.number("order", "$.p"),
    )
    o = e.filter(F.col("side").isin("BUY", "SELL") & F.col("q").isNotNull() & F.col("p").isNotNull())
    return o.groupBy(floor_ts(F.col("e_ts"), MINUTE_US).alias("window_start"), "symbol", "side").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("q").alias("quantity"),
        F.sum(F.col("p") * F.col("q")).alias("notional"),
    )


def funding_snapshots(records: DataFrame) -> DataFrame:
    """Per symbol and announced funding time: how the funding rate moved before it."""
    e = _events(records, ("markPrice@1s", "fundingRate"), rate_value=num("rate"), t_ms=F.col("next_time").try_cast("bigint"))
    r = e.drop("rate").withColumnRenamed("rate_value", "rate").filter(F.col("rate").isNotNull() & F.col("t_ms").isNotNull())
    r = r.withColumn("o", latest_order())
    return r.groupBy("symbol", ms_to_ts(F.col("t_ms")).alias("funding_ts")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.min_by("rate", "o").alias("first_rate"),
        F.max_by("rate", "o").alias("last_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )


def open_interest_series(records: DataFrame) -> DataFrame:
    """Per symbol and minute of E: the latest open interest and the number of readings."""
    e = _events(records, ("openInterest",), oi=num("open_interest"))
    r = e.filter(F.col("oi").isNotNull()).withColumn("o", latest_order())
    return r.groupBy(floor_ts(F.col("e_ts"), MINUTE_US).alias("window_start"), "symbol").agg(
        F.max_by("oi", "o").alias("open_interest"),
        F.count(F.lit(1)).alias("samples"),
    )


def top_symbols_by_quote_volume(trades: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` symbols with the largest quote volume of each UTC day.

    Trades are first reduced to one row per (day, symbol); the ranking window
    then runs on that small table.
    """
    daily = trades.groupBy(utc_date(F.col("event_ts")).alias("day"), "symbol").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    w = Window.partitionBy("day").orderBy(F.col("quote_volume").desc(), F.col("symbol").cast("binary"))
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "symbol", "quote_volume", "trades")


def trade_feed_overlap(trades: DataFrame) -> DataFrame:
    """Minutes where both the aggregate and the individual trade feeds report a symbol."""
    is_agg = F.col("feed") == F.lit("aggTrade")
    is_raw = F.col("feed") == F.lit("trade")
    agg = trades.groupBy(floor_ts(F.col("event_ts"), MINUTE_US).alias("window_start"), "symbol").agg(
        F.count(F.when(is_agg, F.lit(1))).alias("agg_trades"),
        F.try_sum(F.when(is_agg, F.col("quantity_dec"))).cast("double").alias("agg_volume"),
        F.count(F.when(is_raw, F.lit(1))).alias("raw_trades"),
        F.try_sum(F.when(is_raw, F.col("quantity_dec"))).cast("double").alias("raw_volume"),
    )
    return agg.filter((F.col("agg_trades") > 0) & (F.col("raw_trades") > 0))


def depth_activity_minutes(records: DataFrame) -> DataFrame:
    """Order-book churn per symbol and minute of T: updates, changes, removals, empty updates."""
    e = envelopes(records, t_ts=ms_to_ts(J.integer(ENV, "$.data.T")))
    e = e.filter(F.col("feed").startswith("depth") & F.col("symbol").isNotNull() & F.col("t_ts").isNotNull())
    d = e.select(
        "symbol",
        "t_ts",
        J.array_entries(ENV, "$.data.b").alias("bids"),
        J.array_entries(ENV, "$.data.a").alias("asks"),
    )

    def removed(entries: Column) -> Column:
        return F.coalesce(F.size(F.filter(entries, lambda x: J.number(x, "$[1]") == F.lit(0.0))), F.lit(0))

    d = d.select(
        "symbol",
        "t_ts",
        F.coalesce(F.array_size("bids"), F.lit(0)).alias("nb"),
        F.coalesce(F.array_size("asks"), F.lit(0)).alias("na"),
        (removed(F.col("bids")) + removed(F.col("asks"))).alias("nr"),
    )
    return d.groupBy(floor_ts(F.col("t_ts"), MINUTE_US).alias("window_start"), "symbol").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sum("nb").cast("bigint").alias("bid_changes"),
        F.sum("na").cast("bigint").alias("ask_changes"),
        F.sum("nr").cast("bigint").alias("removals"),
        F.count(F.when((F.col("nb") + F.col("na")) == 0, F.lit(1))).alias("empty_updates"),
    )


def minute_closes(trades: DataFrame) -> DataFrame:
    """Last traded price per symbol and minute, by trade time, partition, offset."""
    k = event_order_key(F.col("event_ms"), F.col("partition"), F.col("offset"))
    return trades.groupBy(floor_ts(F.col("event_ts"), MINUTE_US).alias("window_start"), "symbol").agg(
        F.max_by("price", k).alias("close")
    )


def minute_marks(records: DataFrame) -> DataFrame:
    """Latest mark price per symbol and minute of E."""
    e = _events(records, ("markPrice@1s",), p=num("price"))
    m = e.filter(F.col("p").isNotNull()).withColumn("o", latest_order())
    return m.groupBy(floor_ts(F.col("e_ts"), MINUTE_US).alias("window_start"), "symbol").agg(F.max_by("p", "o").alias("mark_price"))


def mark_trade_basis(trades: DataFrame, other_records: DataFrame) -> DataFrame:
    """Per symbol and minute: last trade price minus last mark price, also in basis points.

    Both sides are reduced to one row per (minute, symbol) before the join.
    """
    j = minute_closes(trades).join(minute_marks(other_records), ["window_start", "symbol"])
    basis = F.col("close") - F.col("mark_price")
    return j.select(
        "window_start",
        "symbol",
        "close",
        "mark_price",
        basis.alias("basis"),
        (basis / F.col("mark_price") * F.lit(10_000.0)).alias("basis_bps"),
    )


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str], order: str = "o") -> DataFrame:
    """For each key, the values of the row greatest in ``order``."""
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_last"))
    return last.select(*keys, "_last.*")


def book_quote_rows(records: DataFrame) -> DataFrame:
    """Best-quote messages with an integer E, ready for :func:`latest_per_key`."""
    e = _events(records, ("bookTicker",))
    return e.select(
        "symbol",
        num("bid").alias("bid_price"),
        num("bid_qty").alias("bid_qty"),
        num("ask").alias("ask_price"),
        num("ask_qty").alias("ask_qty"),
        F.col("e_ts").alias("quote_ts"),
        latest_order().alias("o"),
    )


def ticker_rows(records: DataFrame) -> DataFrame:
    """Ticker and mini-ticker messages with an integer E."""
    e = _events(records, ("ticker", "miniTicker"))
    return e.select(
        "symbol",
        "feed",
        num("close").alias("close"),
        num("change_pct").alias("change_pct"),
        num("volume").alias("volume_24h"),
        F.col("e_ts").alias("ticker_ts"),
        latest_order().alias("o"),
    )


def kline_board_rows(records: DataFrame) -> DataFrame:
    """Kline snapshots with text symbol and interval and an integer start time."""
    e = envelopes(
        records,
        e_ms=J.integer(ENV, "$.data.E"),
        interval=J.text(ENV, "$.data.k.i"),
        window_start=ms_to_ts(J.integer(ENV, "$.data.k.t")),
    )
    e = e.filter(
        F.col("feed").startswith("kline_") & F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("window_start").isNotNull()
    )
    k = e.select(
        "symbol",
        "interval",
        "window_start",
        J.number(ENV, "$.data.k.o").alias("open"),
        J.number(ENV, "$.data.k.h").alias("high"),
        J.number(ENV, "$.data.k.l").alias("low"),
        J.number(ENV, "$.data.k.c").alias("close"),
        J.number(ENV, "$.data.k.v").alias("volume"),
        J.integer(ENV, "$.data.k.n").alias("trades"),
        J.boolean(ENV, "$.data.k.x").alias("is_candle_closed"),
        latest_order().alias("o"),
    )
    return k


def market_days(trades: DataFrame, other_records: DataFrame) -> DataFrame:
    """One row per symbol and UTC day: prices, turnover, liquidations, last funding rate and open interest.

    Both feeds are reduced to a row per symbol and day before they are joined;
    columns without any input that day are null.
    """
    key = event_order_key(F.col("event_ms"), F.col("partition"), F.col("offset"))
    traded = trades.groupBy(utc_date(F.col("event_ts")).alias("day"), "symbol").agg(
        F.min_by("price", key).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", key).alias("close"),
        F.try_sum("quantity_dec").cast("double").alias("volume"), F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
    )
    feeds = ("forceOrder", "fundingRate", "openInterest")
    e = _events(other_records, feeds, due=num("rate"), held=num("open_interest"), value=J.number("order", "$.p") * J.number("order", "$.q"))
    e = e.withColumn("o", latest_order())
    of = lambda feed, column: F.when(F.col("feed") == feed, F.col(column))
    used = F.coalesce(*[of(feed, column) for feed, column in zip(feeds, ("value", "due", "held"))]).isNotNull()
    latest = lambda feed, column: F.max_by(column, F.when(of(feed, column).isNotNull(), F.col("o")))
    told = e.where(used).groupBy(utc_date(F.col("e_ts")).alias("day"), "symbol").agg(
        F.sum(of("forceOrder", "value")).alias("liquidated"),
        latest("fundingRate", "due").alias("funding_rate"),
        latest("openInterest", "held").alias("open_interest"),
    )
    vwap = F.try_divide(F.col("quote_volume"), F.col("volume")).alias("vwap")
    return traded.join(told, ["day", "symbol"], "full_outer").select(
        "day", "symbol", "open", "high", "low", "close", "volume", "quote_volume", vwap, "liquidated", "funding_rate", "open_interest"
    )
