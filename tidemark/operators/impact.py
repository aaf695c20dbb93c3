"""What trades cost and what they moved: each trade against quotes before it and prices after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.asof import HOUR_MS, with_last_before
from tidemark.operators.decode import AMOUNT, num, other_messages
from tidemark.operators.whales import whale_trades
from tidemark.session import stored

_MINUTE_MS = 60_000


def best_quotes(records: DataFrame) -> DataFrame:
    """Best-quote messages with a whole event time and two numeric prices, as exact decimals too."""
    e = other_messages(records, ("bookTicker",)).where(F.col("symbol").isNotNull() & F.col("e_ms").isNotNull())
    e = e.select(
        "symbol", "e_ms", "timestamp", "partition", "offset",
        num("bid").alias("bid_value"), num("ask").alias("ask_value"),
        F.col("bid").try_cast(AMOUNT).alias("bid_dec"), F.col("ask").try_cast(AMOUNT).alias("ask_dec"),
    )
    return e.where("bid_value IS NOT NULL AND ask_value IS NOT NULL").withColumnsRenamed({"bid_value": "bid", "ask_value": "ask"})


def _signed(bps: Column) -> Column:
    """Basis points in the aggressor's direction; null when the aggressor is not known."""
    return F.when(F.col("is_buyer_maker"), F.lit(0.0) - bps).when(~F.col("is_buyer_maker"), bps)


def trade_quote_match(trades: DataFrame, other_records: DataFrame, slice_ms: int = HOUR_MS) -> DataFrame:
    """Every trade with the best quote in force at its time and its cost over the mid price.

    ``trades`` is the output of :func:`tidemark.operators.decode.valid_trades`.
    ``cost_bps`` is positive when the aggressor paid more than the mid price.  The
    difference is taken in exact decimals, at twice its size to avoid halving.
    """
    trades = stored(trades.select("partition", "offset", "symbol", "event_ms", "event_ts", "price", "price_dec", "quantity", "is_buyer_maker"), "trades")
    quotes = stored(best_quotes(other_records), "quotes").withColumn("event_ms", F.col("e_ms")).withColumnRenamed("timestamp", "quote_ts")
    order = ["quote_ts", "partition", "offset"]
    met = with_last_before(trades, quotes, "symbol", "event_ms", order, ["bid", "ask", "bid_dec", "ask_dec", "e_ms"], slice_ms)
    both = F.col("bid_dec") + F.col("ask_dec")
    over = (F.col("price_dec") + F.col("price_dec") - both).cast("double") / F.nullif(both, F.lit(0)).cast("double")
    return met.select(
        "partition", "offset", "symbol", "event_ts", "price", "quantity", "bid", "ask",
        (F.col("event_ms") - F.col("e_ms")).alias("quote_age_ms"),
        _signed(over * 10_000).alias("cost_bps"),
    )


def whale_impact(trades: DataFrame, min_notional: float = 10_000.0, minutes: tuple[int, ...] = (1, 5), slice_ms: int = HOUR_MS) -> DataFrame:
    """Every whale trade with the symbol's price some minutes later and the move in the whale's direction.

    A later price is that of the last trade up to then.  It is null while the
    symbol has no trade after that time, since its minutes aren't over yet.
    """
    columns = ["partition", "offset", "symbol", "event_ms", "event_ts", "price", "price_dec", "quantity", "is_buyer_maker"]
    trades = stored(trades.select(*columns), "trades")
    ends = trades.groupBy("symbol").agg(F.max("event_ms").alias("end_ms"))
    whales = whale_trades(trades, min_notional).join(ends, "symbol")
    asks = whales.withColumn("minutes", F.explode(F.array(*map(F.lit, minutes)))).withColumn("due_ms", F.col("event_ms") + F.col("minutes") * _MINUTE_MS)
    later = trades.select("symbol", F.col("event_ms").alias("due_ms"), "partition", "offset", F.struct(F.col("price"), F.col("price_dec").alias("exact")).alias("later"))
    met = with_last_before(asks, later, "symbol", "due_ms", ["partition", "offset"], ["later"], slice_ms)
    known = met.withColumn("later", F.when(F.col("end_ms") > F.col("due_ms"), F.col("later")))
    kept = ["partition", "offset", "symbol", "event_ts", "price", "notional", "price_dec", "is_buyer_maker"]
    wide = known.groupBy(*kept).agg(*[F.max(F.when(F.col("minutes") == m, F.col("later"))).alias(f"after_{m}") for m in minutes])

    def move(m: int) -> Column:
        change = (F.col(f"after_{m}.exact") - F.col("price_dec")).cast("double") / F.nullif("price_dec", F.lit(0)).cast("double")
        return _signed(change * 10_000).alias(f"move_{m}m_bps")

    return wide.select(*kept[:6], *[F.col(f"after_{m}.price").alias(f"price_{m}m") for m in minutes], *map(move, minutes))
