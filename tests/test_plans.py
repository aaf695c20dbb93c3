"""Physical plans: the shapes that keep jobs fast at scale."""

from __future__ import annotations

import re

from tidemark.operators import candles as C
from tidemark.operators import decode as D
from tidemark.plans import feeds, health, trades
from tidemark.sources.topics import kafka_source_options, read_records


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candles_are_one_hash_aggregation_with_one_exchange(spark, sf01):
    recs = read_records(spark, f"{sf01}/trade_records.parquet")
    plan = plan_text(C.candles(D.valid_trades(recs)))
    assert "SortAggregate" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("HashAggregate") == 2


def test_the_value_is_parsed_once(spark, sf01):
    recs = read_records(spark, f"{sf01}/trade_records.parquet")
    plan = plan_text(C.candles(D.valid_trades(recs)))
    # One targeted parse; the full parse appears only as the fallback for flagged messages.
    assert plan.count("from_json") == 1 and plan.count("parseJson") == 1
    assert re.search(r"CASE WHEN isnull\(j#\d+\._corrupt\) THEN true ELSE isnotnull\(static_invoke\(VariantExpressionEvalUtils\.parseJson", plan)
    depth = read_records(spark, f"{sf01}/depth_records.parquet")
    from tidemark.operators.market import depth_activity_minutes

    assert plan_text(depth_activity_minutes(depth)).count("parseJson") == 1


def test_scans_read_only_needed_columns(spark, sf01):
    recs = read_records(spark, f"{sf01}/trade_records.parquet")
    plan = plan_text(C.candles(D.valid_trades(recs)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan) or re.search(r"struct<([^>]*)>", plan)
    assert "key" not in schema.group(1).split(",")[0]
    assert "topic:" not in schema.group(1)


def test_reconciliation_joins_without_a_further_shuffle(spark, sf01):
    plan = plan_text(feeds.candle_reconciliation(spark, sf01))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_no_plan_evaluates_python(spark, sf01):
    for df in [trades.candles_1m(spark, sf01), health.feed_gaps(spark, sf01), feeds.depth_activity_minutes(spark, sf01)]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_kafka_options():
    opts = kafka_source_options("b:9092", "trade", {0: 5, 2: 7}, max_per_trigger=1000, min_partitions=24)
    assert opts["subscribe"] == "trade"
    assert opts["startingOffsets"] == '{"trade": {"0": 5, "2": 7}}'
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "24"
    assert opts["failOnDataLoss"] == "false"
    assert kafka_source_options("b:9092", "depth", "earliest")["startingOffsets"] == "earliest"


def test_other_feeds_are_parsed_once(spark, sf01):
    from tidemark.operators.market import quote_spread_minutes

    other = read_records(spark, f"{sf01}/other_records.parquet")
    plan = plan_text(quote_spread_minutes(other))
    assert plan.count("from_json") == 1 and plan.count("parseJson") == 1
