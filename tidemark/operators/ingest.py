"""From raw websocket frames to routed, symbol-keyed envelopes.

A collector receives frames ``{"stream": ..., "data": {...}}`` from a
multi-feed connection.  These operators do its per-message work on whole
tables or streams of landed frames: split frames into stream and payload,
set malformed frames aside with a reason, keep subscribed feeds, wrap
envelopes and route them to topics.  All are narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.feeds import feed_type, stream_symbol

FRAME = "doc"

# Routing rules of the collector, in order; the first substring found in the
# stream name picks the topic.
DEFAULT_ROUTES: list[tuple[str, str]] = [
    ("depth", "depth"),
    ("trade", "trade"),
    ("aggTrade", "trade"),
    ("kline", "kline"),
]
DEFAULT_TOPIC = "other"

# Subscription presets of the collector launchers.
FEED_PRESETS: dict[str, list[str]] = {
    "depth": ["depth@100ms"],
    "depth_kline_trades": ["depth@100ms", "kline_1m", "aggTrade"],
}


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame once; adds ``doc`` (variant), ``is_object``, ``stream`` and ``feed``.

    ``stream`` is the frame's stream member when it is text, else null; ``feed``
    is the text after its first ``@``.
    """
    parsed = frames.select("*", F.explode(F.array(J.parse_whole_json(F.col("frame")))).alias("doc"))
    stream = J.text(FRAME, "$.stream")
    return parsed.select("*", J.is_object(FRAME).alias("is_object"), stream.alias("stream"), feed_type(stream).alias("feed"))


def _data_text() -> Column:
    """The frame's data member as JSON text, ``'{}'`` when absent.

    Objects are cut from the frame text as they are (member order and number
    spelling kept); other values are written from the parsed variant, which
    keeps strings quoted.
    """
    member = F.try_variant_get(FRAME, "$.data", "variant")
    as_written = F.get_json_object(F.col("frame"), "$.data")
    text = F.when(J.is_object(member), as_written).otherwise(F.to_json(member))
    return F.coalesce(text, F.lit("{}"))


def _stream_or_unknown() -> Column:
    return F.coalesce(F.col("stream"), F.lit("unknown"))


def unwrap_frames(frames: DataFrame) -> DataFrame:
    """Stream name and payload of every frame, with defaults for missing members.

    For a JSON object: ``stream`` defaults to ``'unknown'`` and ``data`` (JSON
    text) to ``'{}'``.  For null, unparseable or non-object frames both are null.
    """
    p = parse_frames(frames)
    obj = F.col("is_object")
    return p.select(
        "offset",
        F.when(obj, _stream_or_unknown()).alias("stream"),
        F.when(obj, _data_text()).alias("data"),
    )


def frame_reason(required: list[str] | tuple[str, ...] = ()) -> Column:
    """Why a parsed frame is malformed, or null when it is good.

    In order: ``null``, ``not_json``, ``not_object``, then ``missing:<member>``
    for the first absent required member.
    """
    expr = F.when(F.col("frame").isNull(), F.lit("null"))
    expr = expr.when(F.col(FRAME).isNull(), F.lit("not_json"))
    expr = expr.when(~F.col("is_object"), F.lit("not_object"))
    for member in required:
        present = F.try_variant_get(FRAME, f"$.{member}", "variant").isNotNull()
        expr = expr.when(~present, F.lit(f"missing:{member}"))
    return expr


def split_malformed(frames: DataFrame, required: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Mark every frame good or bad with the first reason it fails."""
    p = parse_frames(frames).withColumn("reason", frame_reason(required))
    return p.select("offset", F.col("reason").isNull().alias("good"), "reason")


def partition_frames(frames: DataFrame, required: list[str] | tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: parsed well-formed frames, and malformed ones with their reason."""
    p = parse_frames(frames).withColumn("reason", frame_reason(required))
    return p.filter(F.col("reason").isNull()).drop("reason"), p.filter(F.col("reason").isNotNull())


def select_feeds(frames: DataFrame, feeds: list[str] | str, symbols: list[str] | None = None) -> DataFrame:
    """Frames of subscribed feeds: stream equal to ``lower(symbol)@feed``.

    ``feeds`` is a list of feed types or a preset name (``depth``,
    ``depth_kline_trades``).  ``symbols=None`` subscribes every symbol.  Feed
    types compare case-sensitively (``kline_1m`` is not ``kline_1M``).
    """
    if isinstance(feeds, str):
        feeds = FEED_PRESETS[feeds]
    p = parse_frames(frames)
    if symbols is None:
        cond = F.col("feed").isin(*feeds)
    else:
        streams = [f"{s.lower()}@{f}" for s in symbols for f in feeds]
        cond = F.col("stream").isin(*streams)
    return p.filter(cond).select("offset", "stream")


def route(stream: Column, rules: list[tuple[str, str]] | None = None, default: str = DEFAULT_TOPIC, prefix: str = "") -> Column:
    """Topic of a stream name: first rule whose substring occurs in it, else ``default``.

    Matching is case-sensitive; ``prefix`` is put in front of every topic name
    (for example ``"exchange-"``).
    """
    rules = DEFAULT_ROUTES if rules is None else rules
    expr = None
    for needle, topic in rules:
        cond = stream.contains(needle)
        expr = F.when(cond, F.lit(prefix + topic)) if expr is None else expr.when(cond, F.lit(prefix + topic))
    return F.lit(prefix + default) if expr is None else expr.otherwise(F.lit(prefix + default))


def route_topics(frames: DataFrame, rules: list[tuple[str, str]] | None = None, default: str = DEFAULT_TOPIC, prefix: str = "") -> DataFrame:
    """Topic of every well-formed frame by ordered substring rules."""
    p = parse_frames(frames).filter(F.col("is_object")).withColumn("stream", _stream_or_unknown())
    return p.select("offset", "stream", route(F.col("stream"), rules, default, prefix).alias("topic"))


def wrap_envelopes(frames: DataFrame) -> DataFrame:
    """Envelope of every well-formed frame: symbol, stream, untouched payload, receive time."""
    p = parse_frames(frames).filter(F.col("is_object")).withColumn("stream", _stream_or_unknown())
    return p.select(
        "offset",
        stream_symbol(F.col("stream")).alias("symbol"),
        "stream",
        _data_text().alias("data"),
        F.unix_millis("ingest_ts").alias("ts"),
    )


def ingest_frames(frames: DataFrame, rules: list[tuple[str, str]] | None = None, default: str = DEFAULT_TOPIC, prefix: str = "") -> DataFrame:
    """Parsed frames with envelope, topic and quarantine reason.

    Columns: ``offset, ingest_ts, frame, reason, topic, symbol, stream, data,
    ts``.  Malformed frames keep their reason and have null envelope fields.
    """
    p = parse_frames(frames).withColumn("reason", frame_reason())
    good = F.col("reason").isNull()
    stream = _stream_or_unknown()
    return p.select(
        "offset",
        "ingest_ts",
        "frame",
        "reason",
        F.when(good, route(stream, rules, default, prefix)).alias("topic"),
        F.when(good, stream_symbol(stream)).alias("symbol"),
        F.when(good, stream).alias("stream"),
        F.when(good, _data_text()).alias("data"),
        F.when(good, F.unix_millis("ingest_ts")).alias("ts"),
    )


def envelope_json(df: DataFrame) -> Column:
    """The envelope ``{"symbol", "stream", "data", "ts"}`` as JSON text, payload kept as JSON."""
    return F.to_json(
        F.struct(
            F.col("symbol").alias("symbol"),
            F.col("stream").alias("stream"),
            F.parse_json(F.col("data")).alias("data"),
            F.col("ts").alias("ts"),
        )
    )


def frame_feed(frames: DataFrame) -> DataFrame:
    """Every frame with its feed type (null for malformed frames, which still count)."""
    return parse_frames(frames).select("offset", "ingest_ts", "feed")
