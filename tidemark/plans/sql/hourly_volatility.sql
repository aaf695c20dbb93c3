-- Hourly candles with active minutes and the root of the summed squared log returns between their closes.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM trade_records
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
    SELECT "partition", "offset", "timestamp", symbol,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS price,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) END AS quantity,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.T') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) END AS t,
           try_cast(json_extract_string(js, '$.data.p') AS DECIMAL(38, 18)) AS price_dec,
           try_cast(json_extract_string(js, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           try_cast(json_extract_string(js, '$.data.a') AS BIGINT) AS id,
           CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS m
    FROM feeds WHERE feed = 'aggTrade' AND symbol IS NOT NULL
),
trades AS (
    SELECT *, CAST(floor(t) AS BIGINT) AS t_ms FROM parsed WHERE price IS NOT NULL AND quantity IS NOT NULL AND t IS NOT NULL
),
minutes AS (
    SELECT t_ms - ((t_ms % 60000) + 60000) % 60000 AS ms, symbol, first(price ORDER BY t_ms, "partition", "offset") AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY t_ms, "partition", "offset") AS close, sum(quantity_dec) AS volume
    FROM trades GROUP BY 1, 2
),
stepped AS (
    SELECT *, ms - ((ms % 3600000) + 3600000) % 3600000 AS hour,
           lag(close) OVER (PARTITION BY symbol, ms - ((ms % 3600000) + 3600000) % 3600000 ORDER BY ms) AS before
    FROM minutes
)
SELECT to_timestamp(0) + to_milliseconds(hour) AS window_start, symbol, first(open ORDER BY ms) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ms) AS close, CAST(sum(volume) AS DOUBLE) AS volume, count(*) AS active_minutes,
       CASE WHEN count(*) = 1 THEN 0.0
            WHEN min(close) > 0 THEN sqrt(sum(CASE WHEN close > 0 AND before > 0 THEN ln(close / before) ^ 2 END)) END AS volatility
FROM stepped GROUP BY hour, symbol
