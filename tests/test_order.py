"""The event-time key orders every admitted trade time without overflow."""

from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.order import event_order_key


def test_latest_admitted_time_still_orders_by_partition_and_offset(spark):
    latest = 253402300799999
    rows = [(latest, 1, 0), (latest, 0, 10**18 - 1), (latest - 1, 99999, 10**18 - 1), (0, 0, 0)]
    df = spark.createDataFrame(rows, "t long, p int, o long")
    keys = df.select("t", "p", "o", event_order_key(F.col("t"), F.col("p"), F.col("o")).alias("k")).collect()
    assert all(isinstance(r.k, Decimal) for r in keys)
    assert [(r.t, r.p, r.o) for r in sorted(keys, key=lambda r: r.k)] == sorted(rows)
