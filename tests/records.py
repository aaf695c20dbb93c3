"""Building small broker-record and frame tables for tests.

All messages built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.topics import FRAME_SCHEMA, RECORD_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def envelope(symbol: str | None, stream: str, data: dict, ts_ms: int | None = None) -> bytes:
    doc = {"stream": stream, "data": data}
    if symbol is not None:
        doc["symbol"] = symbol
    if ts_ms is not None:
        doc["ts"] = ts_ms
    return json.dumps(doc).encode()


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (key, value, topic, partition, offset, broker time in ms)."""
    data = [
        (None if k is None else k.encode() if isinstance(k, str) else k, v, t, p, o, ts(ms))
        for k, v, t, p, o, ms in rows
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def agg_trade(symbol: str, offset: int, t: int | None, p, q, partition: int = 0, broker_ms: int | None = None, m: bool = False) -> tuple:
    """One aggTrade record; ``t`` is ms after 2024-01-01, ``None`` leaves ``T`` out."""
    data = {"e": "aggTrade", "p": p, "q": q, "m": m}
    if t is not None:
        data["T"] = T0 + t
    broker = broker_ms if broker_ms is not None else T0 + 1_000_000 + offset
    return (symbol, envelope(symbol, f"{symbol.lower()}@aggTrade", data, broker - 5), "trade", partition, offset, broker)


def frames(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (frame text, landing time in ms, offset)."""
    return spark.createDataFrame([(f, ts(ms), o) for f, ms, o in rows], FRAME_SCHEMA)
