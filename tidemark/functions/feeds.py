"""Names derived from an exchange stream name such as ``btcusdt@depth@100ms``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feed_type(stream: Column) -> Column:
    """Text after the first ``@`` (``depth@100ms``, ``aggTrade``); null without one."""
    pos = F.instr(stream, "@")
    return F.when(pos > 0, F.substring(stream, pos + 1, F.length(stream)))


def stream_symbol(stream: Column) -> Column:
    """Upper-cased text before the first ``@``, or all of it when there is none."""
    return F.upper(F.substring_index(stream, "@", 1))
