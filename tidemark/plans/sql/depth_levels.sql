-- One row per changed price level of every order-book change: side, position, price, quantity.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM depth_records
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
sides AS (
    SELECT "partition", "offset", symbol, js, 'bid' AS side, '$.data.b' AS path FROM feeds WHERE starts_with(feed, 'depth') AND json_type(js, '$.data.b') = 'ARRAY'
    UNION ALL
    SELECT "partition", "offset", symbol, js, 'ask' AS side, '$.data.a' AS path FROM feeds WHERE starts_with(feed, 'depth') AND json_type(js, '$.data.a') = 'ARRAY'
),
levels AS (
    SELECT "partition", "offset", symbol, js, side, path, UNNEST(range(CAST(json_array_length(js, path) AS BIGINT))) AS level FROM sides
)
SELECT "partition", "offset", symbol, side, CAST(level AS INTEGER) AS level,
       CASE WHEN isfinite(try_cast(json_extract_string(js, path || '[' || level || '][0]') AS DOUBLE)) THEN try_cast(json_extract_string(js, path || '[' || level || '][0]') AS DOUBLE) END AS price,
       CASE WHEN isfinite(try_cast(json_extract_string(js, path || '[' || level || '][1]') AS DOUBLE)) THEN try_cast(json_extract_string(js, path || '[' || level || '][1]') AS DOUBLE) END AS quantity,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.T') AS BIGINT)) AS event_ts
FROM levels
