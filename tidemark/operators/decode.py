"""Decoders that turn raw broker records into typed market-data rows.

A broker record is ``key, value, topic, partition, offset, timestamp`` with
``value`` a UTF-8 JSON envelope ``{"symbol", "stream", "data", "ts"}``.
:func:`envelopes` parses each value exactly once into a variant, and the feed
decoders read their fields from it with case-sensitive paths.  Trade messages,
most of the traffic, take a cheaper route: :func:`trade_messages` parses only
the members a trade needs.  A decoder keeps a record when its feed type
matches, and turns a missing or malformed field into null instead of dropping
the record or failing the job.

All functions take and return DataFrames and work on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.feeds import feed_type
from tidemark.functions.time import ms_to_ts

ENV = "env"

# Exact decimal used where sums or differences must not depend on float rounding.
AMOUNT = "decimal(38,18)"

# Candle intervals of the exchange's kline streams, shortest first.
KLINE_INTERVALS = ["1m", "3m", "5m", "15m", "30m", "1h", "2h", "4h", "6h", "8h", "12h", "1d", "3d", "1w", "1M"]


def envelopes(records: DataFrame, **fields: Column) -> DataFrame:
    """Parse each record's value once and expose the envelope members.

    Adds ``env`` (variant, null when the value is null or not JSON),
    ``is_envelope`` (the value is a JSON object), ``stream``, ``feed`` and
    ``symbol`` (null unless the member is text), plus any ``fields`` given as
    expressions over ``env``.

    The parse and the extractions each sit in a generator.  Catalyst cannot
    push a later filter into a generator's expressions, so a filter on an
    extracted field reads the computed column instead of repeating the parse
    or the variant lookup.
    """
    parsed = records.select("*", F.explode(F.array(J.parse_json(F.col("value").cast("string")))).alias("env"))
    extracted = {
        "is_envelope": J.is_object(ENV),
        "stream": J.text(ENV, "$.stream"),
        "symbol": J.text(ENV, "$.symbol"),
        **fields,
    }
    struct = F.struct(*[c.alias(n) for n, c in extracted.items()])
    out = parsed.select("*", F.inline(F.array(struct)))
    return out.withColumn("feed", feed_type(F.col("stream")))


def _feed_is(*feeds: str) -> Column:
    return F.col("feed").isin(*feeds)


def _event_ts(path: str = "$.data.E") -> Column:
    return ms_to_ts(J.integer(ENV, path))


# Members a trade message carries.  ``stream``, ``symbol`` and ``m`` stay variants
# so their JSON type can be checked; numbers are read as the text they were
# written as (a JSON number or a string), which the parser copies without
# building a tree for the rest of the message.
TRADE_SCHEMA = "stream variant, symbol variant, data struct<p string, q string, T string, t string, m variant, a string>, _corrupt string"
# The same ``data`` members renamed by position: ``T`` (trade time) and ``t``
# (trade id) differ only in case, which column names cannot.
TRADE_DATA = "struct<p string, q string, trade_time string, trade_id string, m variant, agg_id string>"


def trade_messages(records: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Trade-topic records of the given feed types with their trade members.

    Trades are most of the traffic, so this path parses only the members it
    needs (``from_json`` with :data:`TRADE_SCHEMA`) instead of the whole
    message.  Both the parse and the field extraction sit in generators so
    later filters reuse them.  Output: ``partition, offset, timestamp,
    stream, symbol, feed, price, quantity, p_text, q_text, t_text, event_ms,
    trade_id_text, agg_id, is_buyer_maker``.

    A message whose ``data`` is not an object keeps its row with null trade
    fields; that relies on ``spark.sql.json.enablePartialResults``, which
    :func:`tidemark.session.apply_defaults` turns on.
    """
    text = F.col("value").cast("string")
    # Strict JSON: no single-quoted strings and no bare NaN/Infinity tokens.
    options = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    doc = F.from_json(text, TRADE_SCHEMA, options)
    parsed = records.select("partition", "offset", "timestamp", text.alias("text"), F.explode(F.array(doc)).alias("j"))
    # A message the parser flags is either cut short (skipped) or valid JSON with a
    # member of another type (kept, that member null); only flagged messages,
    # which are rare, are parsed in full to tell the two apart.
    readable = F.when(F.col("j._corrupt").isNull(), F.lit(True)).otherwise(J.parse_json(F.col("text")).isNotNull())
    data = F.col("j.data").cast(TRADE_DATA)
    stream = J.text_of(F.col("j.stream"))
    fields = F.struct(
        stream.alias("stream"),
        J.text_of(F.col("j.symbol")).alias("symbol"),
        feed_type(stream).alias("feed"),
        J.number_of_text(data["p"]).alias("price"),
        J.number_of_text(data["q"]).alias("quantity"),
        data["p"].alias("p_text"),
        data["q"].alias("q_text"),
        data["trade_time"].alias("t_text"),
        F.floor(J.number_of_text(data["trade_time"])).alias("event_ms"),
        data["trade_id"].alias("trade_id_text"),
        data["agg_id"].try_cast("bigint").alias("agg_id"),
        J.boolean_of(data["m"]).alias("is_buyer_maker"),
    )
    e = parsed.filter(readable).select("partition", "offset", "timestamp", F.inline(F.array(fields)))
    return e.filter(_feed_is(*feeds))


# Members the other feeds carry (tickers, best quotes, marks, funding, liquidations,
# open interest, long/short ratio), read as their written text; ``o`` stays a
# variant because it is an object in liquidations and a number in tickers.
OTHER_SCHEMA = (
    "stream variant, symbol variant, data struct<E string, b string, B string, a string, A string, c string, "
    "P string, v string, p string, r string, T string, oi string, lsr string, o variant>, _corrupt string"
)
# The same ``data`` members renamed by position, since ``b``/``B``, ``a``/``A`` and
# ``p``/``P`` differ only in case.
OTHER_DATA = (
    "struct<event_time string, bid string, bid_qty string, ask string, ask_qty string, close string, "
    "change_pct string, volume string, price string, rate string, next_time string, open_interest string, "
    "ratio string, order variant>"
)


def other_messages(records: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Other-topic records of the given feed types with their members as text.

    Like :func:`trade_messages`, a targeted parse: only these members are read.
    Output: ``partition, offset, timestamp, stream, symbol, feed, e_ms`` and the
    text members ``bid, bid_qty, ask, ask_qty, close, change_pct, volume,
    price, rate, next_time, open_interest, ratio`` plus ``order`` (variant).
    """
    text = F.col("value").cast("string")
    options = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    doc = F.from_json(text, OTHER_SCHEMA, options)
    parsed = records.select("partition", "offset", "timestamp", text.alias("text"), F.explode(F.array(doc)).alias("j"))
    readable = F.when(F.col("j._corrupt").isNull(), F.lit(True)).otherwise(J.parse_json(F.col("text")).isNotNull())
    data = F.col("j.data").cast(OTHER_DATA)
    stream = J.text_of(F.col("j.stream"))
    members = ["bid", "bid_qty", "ask", "ask_qty", "close", "change_pct", "volume", "price", "rate", "next_time", "open_interest", "ratio", "order"]
    fields = F.struct(
        stream.alias("stream"),
        J.text_of(F.col("j.symbol")).alias("symbol"),
        feed_type(stream).alias("feed"),
        data["event_time"].try_cast("bigint").alias("e_ms"),
        *[data[m].alias(m) for m in members],
    )
    e = parsed.filter(readable).select("partition", "offset", "timestamp", F.inline(F.array(fields)))
    return e.filter(_feed_is(*feeds))


def num(column: str) -> Column:
    """A finite number from a text member of :func:`other_messages`, else null."""
    return J.number_of_text(F.col(column))


def agg_trades(records: DataFrame) -> DataFrame:
    """Aggregate-trade messages as typed trades, one row per record."""
    return trade_messages(records, ("aggTrade",)).select(
        "partition",
        "offset",
        "symbol",
        "price",
        "quantity",
        ms_to_ts(F.col("t_text").try_cast("bigint")).alias("event_ts"),
        "is_buyer_maker",
        F.col("timestamp").alias("record_ts"),
    )


def raw_trades(records: DataFrame) -> DataFrame:
    """Individual (unaggregated) trade messages, one row per record."""
    return trade_messages(records, ("trade",)).select(
        "partition",
        "offset",
        "symbol",
        "price",
        "quantity",
        ms_to_ts(F.col("t_text").try_cast("bigint")).alias("event_ts"),
        F.col("trade_id_text").try_cast("bigint").alias("trade_id"),
        "is_buyer_maker",
        F.col("timestamp").alias("record_ts"),
    )


def valid_trades(records: DataFrame, feeds: tuple[str, ...] = ("aggTrade",)) -> DataFrame:
    """Trades usable for candles: text symbol and numeric price, quantity and time.

    Output: ``partition, offset, record_ts, symbol, feed, price, quantity,
    price_dec, quantity_dec, event_ms, agg_id, is_buyer_maker, event_ts``.  ``price_dec`` and
    ``quantity_dec`` are exact decimals of the same values, for sums and
    differences that must not pick up float rounding.
    """
    trades = trade_messages(records, feeds).filter(
        F.col("symbol").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("event_ms").between(-62135596800000, 253402300799999)
    )
    return trades.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_ts"),
        "symbol",
        "feed",
        "price",
        "quantity",
        F.col("p_text").try_cast(AMOUNT).alias("price_dec"),
        F.col("q_text").try_cast(AMOUNT).alias("quantity_dec"),
        "event_ms",
        "agg_id",
        "is_buyer_maker",
        F.timestamp_millis("event_ms").alias("event_ts"),
    )


def _kline(path: str) -> Column:
    return J.number(ENV, "$.data.k." + path)


def kline_snapshots(records: DataFrame) -> DataFrame:
    """Exchange candle snapshots of every interval, open and closed alike."""
    return envelopes(records).filter(F.col("feed").startswith("kline_")).select(
        "partition",
        "offset",
        "symbol",
        J.raw_text(ENV, "$.data.k.i").alias("interval"),
        _event_ts("$.data.k.t").alias("window_start"),
        _event_ts("$.data.k.T").alias("window_end"),
        _kline("o").alias("open"),
        _kline("h").alias("high"),
        _kline("l").alias("low"),
        _kline("c").alias("close"),
        _kline("v").alias("volume"),
        _kline("q").alias("quote_volume"),
        J.integer(ENV, "$.data.k.n").alias("trades"),
        J.boolean(ENV, "$.data.k.x").alias("is_candle_closed"),
    )


def kline_view(records: DataFrame) -> DataFrame:
    """Every kline record in a fixed typed view; nothing is filtered.

    A null or unparseable value still gives a row, with null fields.
    """
    e = envelopes(records)
    return e.select(
        "partition",
        "offset",
        _event_ts("$.data.k.t").alias("window_start"),
        F.col("symbol"),
        J.raw_text(ENV, "$.data.k.i").alias("interval"),
        _kline("o").alias("open"),
        _kline("h").alias("high"),
        _kline("l").alias("low"),
        _kline("c").alias("close"),
        _kline("v").alias("volume"),
        J.integer(ENV, "$.data.k.n").alias("trades"),
        J.boolean(ENV, "$.data.k.x").alias("is_candle_closed"),
    )


def kline_status(records: DataFrame, intervals: list[str] | None = None) -> DataFrame:
    """Interval label, close, volume and closed/in-progress status per snapshot."""
    intervals = intervals or KLINE_INTERVALS
    closed = F.coalesce(J.boolean(ENV, "$.data.k.x"), F.lit(False))
    return (
        envelopes(records, interval=J.text(ENV, "$.data.k.i"))
        .filter(F.col("is_envelope") & F.col("interval").isin(*intervals))
        .select(
            "partition",
            "offset",
            "symbol",
            "interval",
            _kline("c").alias("close"),
            _kline("v").alias("volume"),
            F.when(closed, F.lit("closed")).otherwise(F.lit("in_progress")).alias("status"),
        )
    )


def closed_klines(records: DataFrame, interval: str = "1m") -> DataFrame:
    """Closed exchange candles of one interval with missing numbers as zero.

    Keeps records whose ``data.k`` is a non-empty object, ``k.x`` is true and
    ``k.i`` equals ``interval`` (case-sensitive: ``1M`` is a month).  The symbol
    comes from ``k.s``.  ``price_dec``-style exact decimals are kept alongside
    for reconciliation.
    """
    k = F.try_variant_get(ENV, "$.data.k", "map<string,variant>")

    def zero(path: str) -> Column:
        return F.coalesce(_kline(path), F.lit(0.0))

    def zero_dec(path: str) -> Column:
        return F.coalesce(J.raw_text(ENV, "$.data.k." + path).try_cast(AMOUNT), F.lit(0).cast(AMOUNT))

    e = envelopes(records, k_size=F.size(k), closed=J.boolean(ENV, "$.data.k.x"), interval=J.text(ENV, "$.data.k.i"))
    return (
        e.filter((F.col("k_size") > 0) & (F.col("closed") == F.lit(True)) & (F.col("interval") == F.lit(interval)))
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("record_ts"),
            F.coalesce(ms_to_ts(J.integer(ENV, "$.data.k.t")), F.timestamp_millis(F.lit(0))).alias("window_start"),
            F.coalesce(J.text(ENV, "$.data.k.s"), F.lit("")).alias("symbol"),
            zero("o").alias("open"),
            zero("h").alias("high"),
            zero("l").alias("low"),
            zero("c").alias("close"),
            zero("v").alias("volume"),
            F.coalesce(J.integer(ENV, "$.data.k.n"), F.lit(0).cast("bigint")).alias("trades"),
            zero_dec("o").alias("open_dec"),
            zero_dec("h").alias("high_dec"),
            zero_dec("l").alias("low_dec"),
            zero_dec("c").alias("close_dec"),
            zero_dec("v").alias("volume_dec"),
        )
    )


def tickers(records: DataFrame) -> DataFrame:
    """24-hour ticker and mini-ticker figures: close, change percent, volume."""
    return other_messages(records, ("ticker", "miniTicker")).select(
        "partition",
        "offset",
        "symbol",
        "feed",
        num("close").alias("close"),
        num("change_pct").alias("change_pct"),
        num("volume").alias("volume_24h"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )


def book_tickers(records: DataFrame) -> DataFrame:
    """Best bid and ask with sizes; ``b``/``B`` and ``a``/``A`` are distinct members."""
    return other_messages(records, ("bookTicker",)).select(
        "partition",
        "offset",
        "symbol",
        num("bid").alias("bid_price"),
        num("bid_qty").alias("bid_qty"),
        num("ask").alias("ask_price"),
        num("ask_qty").alias("ask_qty"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )


def depth_prices(records: DataFrame) -> DataFrame:
    """First changed bid and ask price of every depth record.

    Every record gives a row, including null or unparseable values.  These are
    the first levels of a book *change*, not the best quotes of the book.
    """
    return envelopes(records).select(
        "partition",
        "offset",
        J.raw_text(ENV, "$.symbol").alias("symbol"),
        J.number(ENV, "$.data.b[0][0]").alias("bid_price"),
        J.number(ENV, "$.data.a[0][0]").alias("ask_price"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def _is_depth() -> Column:
    return F.col("feed").startswith("depth")


def depth_level_counts(records: DataFrame) -> DataFrame:
    """Number of bid and ask levels carried by each order-book change."""
    zero = F.lit(0)
    return envelopes(records).filter(_is_depth()).select(
        "partition",
        "offset",
        "symbol",
        F.coalesce(J.array_size(ENV, "$.data.b"), zero).cast("int").alias("bid_levels"),
        F.coalesce(J.array_size(ENV, "$.data.a"), zero).cast("int").alias("ask_levels"),
        _event_ts("$.data.T").alias("event_ts"),
    )


def depth_levels(records: DataFrame) -> DataFrame:
    """One row per changed price level: side, 0-based position, price, quantity."""
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), J.array_entries(ENV, "$.data.b").alias("entries")),
        F.struct(F.lit("ask").alias("side"), J.array_entries(ENV, "$.data.a").alias("entries")),
    )
    base = envelopes(records).filter(_is_depth()).select(
        "partition", "offset", "symbol", _event_ts("$.data.T").alias("event_ts"), F.inline(sides)
    )
    levels = base.select(
        "partition", "offset", "symbol", "event_ts", "side", F.posexplode("entries").alias("level", "entry")
    )
    return levels.select(
        "partition",
        "offset",
        "symbol",
        "side",
        F.col("level").cast("int").alias("level"),
        J.number(F.col("entry"), "$[0]").alias("price"),
        J.number(F.col("entry"), "$[1]").alias("quantity"),
        "event_ts",
    )


def mark_prices(records: DataFrame) -> DataFrame:
    """Mark price, current funding rate and next funding time."""
    return other_messages(records, ("markPrice@1s",)).select(
        "partition",
        "offset",
        "symbol",
        num("price").alias("mark_price"),
        num("rate").alias("funding_rate"),
        ms_to_ts(F.col("next_time").try_cast("bigint")).alias("next_funding_ts"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )


def funding_rates(records: DataFrame) -> DataFrame:
    """Funding rate and next funding time."""
    return other_messages(records, ("fundingRate",)).select(
        "partition",
        "offset",
        "symbol",
        num("rate").alias("funding_rate"),
        ms_to_ts(F.col("next_time").try_cast("bigint")).alias("next_funding_ts"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )


def liquidations(records: DataFrame) -> DataFrame:
    """Forced liquidation orders: side as given, quantity and price."""
    return other_messages(records, ("forceOrder",)).select(
        "partition",
        "offset",
        "symbol",
        J.raw_text("order", "$.S").alias("side"),
        J.number("order", "$.q").alias("quantity"),
        J.number("order", "$.p").alias("price"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )


def open_interest(records: DataFrame) -> DataFrame:
    """Open interest readings."""
    return other_messages(records, ("openInterest",)).select(
        "partition",
        "offset",
        "symbol",
        num("open_interest").alias("open_interest"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )


def long_short_ratios(records: DataFrame) -> DataFrame:
    """Taker long/short ratio readings."""
    return other_messages(records, ("takerLongShortRatio",)).select(
        "partition",
        "offset",
        "symbol",
        num("ratio").alias("ratio"),
        ms_to_ts(F.col("e_ms")).alias("event_ts"),
    )
