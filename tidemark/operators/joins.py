"""Joins against a side that is usually small, though nothing bounds it in principle.

The small side is written to a table first.  Spark then knows its size in bytes
and broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``; beyond
that it shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import stored


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` if its measured size allows."""
    if small.isStreaming or big.isStreaming:
        return big.join(small, on, how)
    return big.join(stored(small, "small-side"), on, how)
