"""Column names, table paths and intermediate tables shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Later steps then depend on files that every executor can reach, so a lost
    executor costs one task and not the whole lineage.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores, so that no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(column: Column) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(column.cast("string"), F.lit(""))


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that both sides have, null matching null; the left side's columns stay."""
    renamed = {k: f"{k}_on_the_right" for k in keys}
    right = right.withColumnsRenamed(renamed)
    joined = left.join(right, [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()], how)
    return joined.drop(*renamed.values())
