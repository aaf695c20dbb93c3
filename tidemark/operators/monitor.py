"""Feed throughput: message rates, run summaries, running totals, first messages.

Rates count every frame, malformed ones included, over windows aligned to the
epoch.  Running totals use a two-level prefix sum (within a day, then across
day totals) so that no single task ever holds a whole feed's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.time import floor_ts, interval_us, utc_date
from tidemark.operators.decode import envelopes
from tidemark.operators.ingest import frame_reason, parse_frames
from tidemark.operators.joins import join_small
from tidemark.session import stored


def message_rate(frames_with_feed: DataFrame, every: str = "1 minute", by: list[str] | None = None) -> DataFrame:
    """Messages and messages per second per aligned window of ``ingest_ts``."""
    by = ["feed"] if by is None else by
    step = interval_us(every)
    seconds = step / 1_000_000
    agg = frames_with_feed.groupBy(floor_ts(F.col("ingest_ts"), step).alias("window_start"), *by).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return agg.select("window_start", *by, "messages", (F.col("messages") / F.lit(seconds)).alias("rate"))


def run_summary(frames_with_feed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total messages, first and last landing time and mean rate of a run."""
    by = ["feed"] if by is None else by
    agg = frames_with_feed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
    )
    duration = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return agg.select(
        *by,
        "messages",
        "first_ts",
        "last_ts",
        duration.alias("duration_seconds"),
        F.coalesce(F.try_divide(F.col("messages"), duration), F.lit(0.0)).alias("mean_rate"),
    )


def prefix_sum(df: DataFrame, value: str, order: str, by: list[str], out: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` within ``by``, without a single-task window.

    Rows are summed within each (``by``, UTC day of ``order``) first; day totals,
    one row per day, get their own exclusive running sum, which is joined back.
    Each task therefore sees at most one day of one group.  ``df`` is a per-window
    aggregate (one row per group and window), so it is written to a table rather
    than computed again from the raw input for the second use.
    """
    day = utc_date(F.col(order))
    d = stored(df.withColumn("_day", day), "windows")
    within = Window.partitionBy(*by, "_day").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_within", F.sum(value).over(within))
    totals = d.groupBy(*by, "_day").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    joined = join_small(d, totals.select(*by, "_day", "_before"), [*by, "_day"] if by else ["_day"])
    return joined.withColumn(out, (F.col("_within") + F.col("_before")).cast("bigint")).drop("_day", "_within", "_before")


def cumulative_messages(frames_with_feed: DataFrame, every: str = "1 minute") -> DataFrame:
    """Per feed and window: messages and the running total up to the window's end."""
    rates = message_rate(frames_with_feed, every, ["feed"])
    # A null feed is a group of its own; give it a sortable stand-in for the join.
    keyed = rates.withColumn("_feed_key", F.coalesce(F.col("feed"), F.lit("\u0000null")))
    out = prefix_sum(keyed, "messages", "window_start", ["_feed_key"], "cumulative_messages")
    return out.select("feed", "window_start", "messages", "cumulative_messages")


def throughput(frames: DataFrame) -> DataFrame:
    """Per second of landing time: messages, rate and running total of all frames."""
    rates = message_rate(frames.withColumn("_all", F.lit(1)), "1 second", ["_all"])
    out = prefix_sum(rates, "messages", "window_start", ["_all"], "cumulative_messages")
    return out.select("window_start", "messages", "rate", "cumulative_messages")


def collector_runs(frames: DataFrame, max_silence: str = "60 seconds") -> DataFrame:
    """One row per collector run: frames that follow each other with at most ``max_silence`` between them.

    Frames are first counted per second.  Each day's seconds are then compared in
    order, and the days hand on their last frame and the run that was going on,
    so no task needs the whole table.  ``max_silence`` must be a second or more.
    """
    silence = interval_us(max_silence)
    if silence < 1_000_000:
        raise ValueError("max_silence must be at least one second")
    bad = parse_frames(frames).select("ingest_ts", frame_reason().isNotNull().alias("bad"))
    seconds = bad.groupBy(floor_ts(F.col("ingest_ts"), 1_000_000).alias("second")).agg(
        F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"),
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("bad"), 1)).alias("n_bad"),
    )
    seconds = stored(seconds.withColumn("day", utc_date(F.col("second"))), "seconds")
    in_day = Window.partitionBy("day").orderBy("second")
    days = Window.partitionBy(F.lit(0)).orderBy("day")

    before = seconds.groupBy("day").agg(F.max("last").alias("last")).select("day", F.lag("last").over(days).alias("day_before"))
    begun = seconds.join(before, "day").withColumn("previous", F.coalesce(F.lag("last").over(in_day), "day_before"))
    goes_on = F.unix_micros("first") - F.unix_micros("previous") <= silence
    begun = begun.withColumn("begun", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("first")))

    going_on = begun.groupBy("day").agg(F.max("begun").alias("begun"))
    going_on = going_on.select("day", F.last("begun", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    run = F.coalesce(F.last("begun", ignorenulls=True).over(in_day), "carried")
    runs = begun.join(going_on, "day").select("*", run.alias("run_start")).groupBy("run_start").agg(
        F.max("last").alias("run_end"), F.sum("n").alias("messages"), F.sum("n_bad").alias("malformed"), F.max("n").alias("peak_rate")
    )
    duration = (F.unix_micros("run_end") - F.unix_micros("run_start")) / F.lit(1_000_000.0)
    mean = F.coalesce(F.try_divide(F.col("messages"), duration), F.lit(0.0))
    return runs.select("run_start", "run_end", "messages", "malformed", duration.alias("duration_seconds"), mean.alias("mean_rate"), "peak_rate")


def first_messages(records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` records of every topic by broker time, then partition, then offset.

    Every input partition keeps its own first ``n`` of a topic, and only those are merged.
    """
    order = Window.partitionBy("topic").orderBy("timestamp", "partition", "offset")
    top = records.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    obj = F.col("is_envelope")
    return envelopes(top).select(
        "topic",
        "timestamp",
        "partition",
        "offset",
        F.when(obj, J.raw_text("env", "$.symbol")).alias("symbol"),
        F.when(obj, J.raw_text("env", "$.stream")).alias("stream"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("text"),
    )
