"""Locating the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import apply_defaults
from tidemark.sources.topics import read_frames, read_records

RECORD_TABLES = ["trade_records", "depth_records", "kline_records", "other_records"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic table as a batch DataFrame, with the session set to UTC."""
    apply_defaults(spark)
    return read_records(spark, table_path(data_dir, name))


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landed topic tables as one DataFrame."""
    out = None
    for name in RECORD_TABLES:
        df = records(spark, data_dir, name)
        out = df if out is None else out.unionByName(df)
    return out


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed websocket frames as a batch DataFrame."""
    apply_defaults(spark)
    return read_frames(spark, table_path(data_dir, "ws_frames"))
