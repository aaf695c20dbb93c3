-- Aggregate-trade records decoded into typed trades (one row per aggTrade record).
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM trade_records
),
env AS (
    SELECT *, CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream
    FROM rec WHERE json_type(js) = 'OBJECT'
)
SELECT "partition", "offset",
       CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS price,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) END AS quantity,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.T') AS BIGINT)) AS event_ts,
       CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS is_buyer_maker,
       "timestamp" AS record_ts
FROM env
WHERE position('@' IN stream) > 0 AND substr(stream, position('@' IN stream) + 1) = 'aggTrade'
