"""Single-column sort keys for "first" and "last" aggregates.

``min_by(price, struct(t, partition, offset))`` is correct but its struct buffer
forces a sort-based aggregate.  Packing the components into one
``DECIMAL(38,0)`` keeps the aggregate hash-based with map-side combining, which
matters when one symbol carries a third of all trades.

Bounds that keep the packing exact: epoch milliseconds below 10**15 in
magnitude (any time up to the year 9999), partitions below 10**5, offsets below
10**18 for the event-time key; for the arrival key timestamps in microseconds below
10**18 and offsets below 10**15.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"


def _d(c: Column) -> Column:
    return c.cast(KEY_TYPE)


def _scale(power: int) -> Column:
    return F.lit(Decimal(10) ** power).cast(KEY_TYPE)


def event_order_key(event_ms: Column, partition: Column, offset: Column) -> Column:
    """Orders by event time in ms, then broker partition, then offset."""
    return (_d(event_ms) * _scale(23) + _d(partition) * _scale(18) + _d(offset)).cast(KEY_TYPE)


def arrival_order_key(record_ts: Column, partition: Column, offset: Column) -> Column:
    """Orders by broker timestamp (microseconds), then partition, then offset."""
    us = F.unix_micros(record_ts)
    return (_d(us) * _scale(20) + _d(partition) * _scale(15) + _d(offset)).cast(KEY_TYPE)

