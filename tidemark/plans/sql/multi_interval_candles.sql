-- Candles at all fifteen exchange intervals (weeks start Monday, 1M is the calendar month).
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
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.T') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) END AS t,
           CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS is_buyer_maker
    FROM feeds
    WHERE feed IN ('aggTrade') AND symbol IS NOT NULL
),
trades AS (
    SELECT "partition", "offset", "timestamp", symbol, feed, price, quantity, quantity_dec, is_buyer_maker,
           CAST(floor(t) AS BIGINT) AS t_ms, price * quantity AS notional
    FROM parsed
    WHERE price IS NOT NULL AND quantity IS NOT NULL AND t IS NOT NULL
),
assigned AS (
    SELECT '1m' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 60000) + 60000) % 60000) AS window_start, * FROM trades
    UNION ALL
    SELECT '3m' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 180000) + 180000) % 180000) AS window_start, * FROM trades
    UNION ALL
    SELECT '5m' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 300000) + 300000) % 300000) AS window_start, * FROM trades
    UNION ALL
    SELECT '15m' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 900000) + 900000) % 900000) AS window_start, * FROM trades
    UNION ALL
    SELECT '30m' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 1800000) + 1800000) % 1800000) AS window_start, * FROM trades
    UNION ALL
    SELECT '1h' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 3600000) + 3600000) % 3600000) AS window_start, * FROM trades
    UNION ALL
    SELECT '2h' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 7200000) + 7200000) % 7200000) AS window_start, * FROM trades
    UNION ALL
    SELECT '4h' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 14400000) + 14400000) % 14400000) AS window_start, * FROM trades
    UNION ALL
    SELECT '6h' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 21600000) + 21600000) % 21600000) AS window_start, * FROM trades
    UNION ALL
    SELECT '8h' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 28800000) + 28800000) % 28800000) AS window_start, * FROM trades
    UNION ALL
    SELECT '12h' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 43200000) + 43200000) % 43200000) AS window_start, * FROM trades
    UNION ALL
    SELECT '1d' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 86400000) + 86400000) % 86400000) AS window_start, * FROM trades
    UNION ALL
    SELECT '3d' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 0) % 259200000) + 259200000) % 259200000) AS window_start, * FROM trades
    UNION ALL
    SELECT '1w' AS interval, to_timestamp(0) + to_milliseconds(t_ms - (((t_ms - 345600000) % 604800000) + 604800000) % 604800000) AS window_start, * FROM trades
    UNION ALL
    SELECT '1M' AS interval, date_trunc('month', to_timestamp(0) + to_milliseconds(t_ms)) AS window_start, * FROM trades
)
SELECT interval, window_start, symbol,
       arg_min_null(price, [t_ms, "partition", "offset"]) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max_null(price, [t_ms, "partition", "offset"]) AS close,
       CAST(sum(quantity_dec) AS DOUBLE) AS volume,
       count(*) AS trades_count
FROM assigned
GROUP BY 1, 2, 3
