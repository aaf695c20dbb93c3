-- One-minute candles whose open and close follow arrival order (broker time, partition, offset).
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
)
SELECT to_timestamp(0) + to_milliseconds(t_ms - ((t_ms % 60000) + 60000) % 60000) AS window_start,
       symbol,
       arg_min_null(price, [epoch_us("timestamp"), "partition", "offset"]) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max_null(price, [epoch_us("timestamp"), "partition", "offset"]) AS close,
       CAST(sum(quantity_dec) AS DOUBLE) AS volume,
       count(*) AS trades_count
FROM trades
GROUP BY 1, 2
