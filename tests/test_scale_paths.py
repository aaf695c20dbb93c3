"""Paths taken only at scale: joins past the broadcast bound, running totals over many days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_small
from tidemark.operators.monitor import prefix_sum


def test_join_small_falls_back_to_a_shuffled_join(spark):
    big = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id"))
    small = spark.range(0, 7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    broadcast = join_small(big, small, ["k"])
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        shuffled = join_small(big, small, ["k"])
        assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))


def test_prefix_sum_across_days_equals_a_running_window(spark):
    start = dt.datetime(2025, 2, 26, 22, 0)
    rows = [(f, start + dt.timedelta(minutes=37 * i), (i * 7) % 11 + 1) for i in range(200) for f in ("a", "b")]
    df = spark.createDataFrame(rows, "feed string, window_start timestamp, messages bigint")
    got = prefix_sum(df, "messages", "window_start", ["feed"], "total")
    w = Window.partitionBy("feed").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("total", F.sum("messages").over(w))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
    assert df.select(F.to_date("window_start")).distinct().count() > 3
