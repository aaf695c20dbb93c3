-- One-minute OHLCV candles per symbol from aggregate trades, open/close by trade time
-- (then partition, then offset).  DuckDB over the landed trade_records table.
WITH rec AS (
    SELECT "partition", "offset", try(decode(value)) AS s
    FROM trade_records
    WHERE value IS NOT NULL
),
env AS (
    SELECT "partition", "offset", s
    FROM rec
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
),
fields AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(s, '$.symbol') = 'VARCHAR' THEN json_extract_string(s, '$.symbol') END AS symbol,
           CASE WHEN json_type(s, '$.stream') = 'VARCHAR' THEN json_extract_string(s, '$.stream') END AS stream,
           try_cast(json_extract_string(s, '$.data.p') AS DOUBLE) AS price,
           try_cast(json_extract_string(s, '$.data.q') AS DOUBLE) AS quantity,
           try_cast(json_extract_string(s, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           try_cast(json_extract_string(s, '$.data.T') AS DOUBLE) AS t
    FROM env
),
trades AS (
    SELECT "partition", "offset", symbol, price, quantity, quantity_dec, CAST(floor(t) AS BIGINT) AS t_ms
    FROM fields
    WHERE symbol IS NOT NULL
      AND position('@' IN stream) > 0
      AND substr(stream, position('@' IN stream) + 1) = 'aggTrade'
      AND isfinite(price) AND isfinite(quantity) AND isfinite(t)
)
SELECT to_timestamp(0) + to_milliseconds(t_ms - (t_ms % 60000 + 60000) % 60000) AS window_start,
       symbol,
       arg_min_null(price, [t_ms, "partition", "offset"]) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max_null(price, [t_ms, "partition", "offset"]) AS close,
       CAST(sum(quantity_dec) AS DOUBLE) AS volume,
       count(*) AS trades_count
FROM trades
GROUP BY 1, 2
