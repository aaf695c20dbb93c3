"""Approximate quantiles and distinct counts stay within their stated error.

Each check recomputes the exact distribution with pandas and accepts a value
when one of its ranks lies within the allowed band around ``ceil(q n)``.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import decode as D
from tidemark.operators import quality as Q
from tidemark.plans import health, trades
from tidemark.plans.tables import all_records, records

SCALES = ["sf0.01", "odd"]


def rank_ok(sorted_values: np.ndarray, value: float, q: float, band: float) -> bool:
    n = len(sorted_values)
    lo = max(1, math.floor(math.ceil(q * n) - band * n))
    hi = min(n, math.ceil(math.ceil(q * n) + band * n))
    first = int(np.searchsorted(sorted_values, value, side="left")) + 1
    last = int(np.searchsorted(sorted_values, value, side="right"))
    return first <= last and first <= hi and last >= lo


@pytest.mark.parametrize("scale", SCALES)
def test_notional_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    t = D.valid_trades(records(spark, d, "trade_records"))
    exact = t.select("symbol", (F.col("price") * F.col("quantity")).alias("n")).toPandas()
    got = trades.trade_notional_quantiles(spark, d).toPandas()
    assert len(got) == exact.symbol.nunique()
    for row in got.itertuples():
        values = np.sort(exact.loc[exact.symbol == row.symbol, "n"].to_numpy())
        assert row.trades == len(values)
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99), (0.999, row.p999)]:
            assert rank_ok(values, v, q, 0.001), (row.symbol, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_lateness_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = Q.trade_latencies(records(spark, d, "trade_records")).toPandas()
    got = health.lateness_quantiles(spark, d).toPandas()
    assert len(got) == exact.symbol.nunique()
    for row in got.itertuples():
        values = np.sort(exact.loc[exact.symbol == row.symbol, "lateness_ms"].to_numpy())
        assert row.trades == len(values)
        for q, v in [(0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)]:
            assert rank_ok(values, v, q, 0.01), (row.symbol, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_adaptive_whales_are_explained_by_one_threshold_per_symbol(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    t = D.valid_trades(records(spark, d, "trade_records"))
    exact = t.select("symbol", "partition", "offset", (F.col("price") * F.col("quantity")).alias("n")).toPandas()
    got = trades.adaptive_whale_trades(spark, d).toPandas()
    thresholds = got.groupby("symbol")["threshold"].unique()
    assert all(len(v) == 1 for v in thresholds)
    for symbol, (threshold,) in thresholds.items():
        values = np.sort(exact.loc[exact.symbol == symbol, "n"].to_numpy())
        assert rank_ok(values, threshold, 0.999, 0.0005)
        want = exact[(exact.symbol == symbol) & (exact.n >= threshold)]
        have = got[got.symbol == symbol]
        assert sorted(zip(want.partition, want.offset)) == sorted(zip(have.partition, have.offset))
    # A symbol with trades always has at least its largest trade at or above the threshold.
    assert set(thresholds.index) == set(exact.symbol.unique())


@pytest.mark.parametrize("scale", SCALES)
def test_active_symbols_within_five_percent(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = health.active_symbols_hourly(spark, d)
    e = D.envelopes(all_records(spark, d)).filter(F.col("symbol").isNotNull())
    exact = e.groupBy("topic", F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("records_x"), F.count_distinct("symbol").alias("symbols_x")
    )
    j = got.join(exact, ["topic", "window_start"], "full_outer").toPandas()
    assert j.records.notna().all() and j.records_x.notna().all()
    assert (j.records == j.records_x).all()
    assert (abs(j.symbols - j.symbols_x) <= 0.05 * j.symbols_x).all()
