-- Derived one-minute candles against the latest closed 1m exchange candles: differences and status.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM trade_records
),
env AS (
    SELECT *,
           CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream,
           CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol
    FROM rec WHERE json_type(js) = 'OBJECT'
),
feeds AS (
    SELECT *, CASE WHEN position('@' IN stream) > 0 THEN substr(stream, position('@' IN stream) + 1) END AS feed FROM env
),
parsed AS (
    SELECT "partition", "offset", "timestamp", symbol, feed,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS price,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) END AS quantity,
           try_cast(json_extract_string(js, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           try_cast(json_extract_string(js, '$.data.p') AS DECIMAL(38, 18)) AS price_dec,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.T') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) END AS t,
           CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS is_buyer_maker
    FROM feeds
    WHERE feed IN ('aggTrade') AND symbol IS NOT NULL
),
trades AS (
    SELECT "partition", "offset", "timestamp", symbol, feed, price, price_dec, quantity, quantity_dec, is_buyer_maker,
           CAST(floor(t) AS BIGINT) AS t_ms, price * quantity AS notional
    FROM parsed
    WHERE price IS NOT NULL AND quantity IS NOT NULL AND t IS NOT NULL
),
derived AS (
    SELECT to_timestamp(0) + to_milliseconds(t_ms - ((t_ms % 60000) + 60000) % 60000) AS window_start, symbol,
           arg_min_null(price_dec, [t_ms, "partition", "offset"]) AS open,
           max(price_dec) AS high, min(price_dec) AS low,
           arg_max_null(price_dec, [t_ms, "partition", "offset"]) AS close,
           sum(quantity_dec) AS volume, count(*) AS trades_count
    FROM trades GROUP BY 1, 2
),
krec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM kline_records
),
closed AS (
    SELECT "partition", "offset", "timestamp",
           to_timestamp(0) + to_milliseconds(coalesce(try_cast(json_extract_string(js, '$.data.k.t') AS BIGINT), 0)) AS window_start,
           coalesce(CASE WHEN json_type(js, '$.data.k.s') = 'VARCHAR' THEN json_extract_string(js, '$.data.k.s') END, '') AS symbol,
           coalesce(try_cast(json_extract_string(js, '$.data.k.o') AS DECIMAL(38, 18)), 0) AS open, coalesce(try_cast(json_extract_string(js, '$.data.k.h') AS DECIMAL(38, 18)), 0) AS high, coalesce(try_cast(json_extract_string(js, '$.data.k.l') AS DECIMAL(38, 18)), 0) AS low,
           coalesce(try_cast(json_extract_string(js, '$.data.k.c') AS DECIMAL(38, 18)), 0) AS close, coalesce(try_cast(json_extract_string(js, '$.data.k.v') AS DECIMAL(38, 18)), 0) AS volume,
           coalesce(try_cast(json_extract_string(js, '$.data.k.n') AS BIGINT), 0) AS trades
    FROM krec
    WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.data.k') = 'OBJECT' AND len(json_keys(js, '$.data.k')) > 0
      AND json_type(js, '$.data.k.x') = 'BOOLEAN' AND CAST(json_extract(js, '$.data.k.x') AS BOOLEAN)
      AND json_type(js, '$.data.k.i') = 'VARCHAR' AND json_extract_string(js, '$.data.k.i') = '1m'
),
exchange AS (
    SELECT window_start, symbol,
           arg_max_null(open, [epoch_us("timestamp"), "partition", "offset"]) AS open,
           arg_max_null(high, [epoch_us("timestamp"), "partition", "offset"]) AS high,
           arg_max_null(low, [epoch_us("timestamp"), "partition", "offset"]) AS low,
           arg_max_null(close, [epoch_us("timestamp"), "partition", "offset"]) AS close,
           arg_max_null(volume, [epoch_us("timestamp"), "partition", "offset"]) AS volume,
           arg_max_null(trades, [epoch_us("timestamp"), "partition", "offset"]) AS trades
    FROM closed GROUP BY 1, 2
),
joined AS (
    SELECT coalesce(d.window_start, x.window_start) AS window_start, coalesce(d.symbol, x.symbol) AS symbol,
           d.symbol IS NOT NULL AS has_d, x.symbol IS NOT NULL AS has_x,
           d.open - x.open AS open_diff, d.high - x.high AS high_diff, d.low - x.low AS low_diff,
           d.close - x.close AS close_diff, d.volume - x.volume AS volume_diff,
           d.trades_count - x.trades AS count_diff
    FROM derived d FULL OUTER JOIN exchange x ON d.window_start = x.window_start AND d.symbol = x.symbol
),
reconciled AS (
    SELECT window_start, symbol,
           CASE WHEN NOT has_d THEN 'missing_derived'
                WHEN NOT has_x THEN 'missing_exchange'
                WHEN abs(open_diff) <= 0 AND abs(high_diff) <= 0 AND abs(low_diff) <= 0 AND abs(close_diff) <= 0 AND abs(volume_diff) <= 0 THEN 'match'
                ELSE 'mismatch' END AS status,
           CAST(open_diff AS DOUBLE) AS open_diff, CAST(high_diff AS DOUBLE) AS high_diff, CAST(low_diff AS DOUBLE) AS low_diff,
           CAST(close_diff AS DOUBLE) AS close_diff, CAST(volume_diff AS DOUBLE) AS volume_diff, count_diff
    FROM joined
)
SELECT * FROM reconciled
