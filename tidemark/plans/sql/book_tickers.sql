-- Best bid and ask messages; b/B and a/A are distinct members.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM other_records
),
env AS (
    SELECT *, CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream
    FROM rec WHERE json_type(js) = 'OBJECT'
),
feeds AS (
    SELECT *, CASE WHEN position('@' IN stream) > 0 THEN substr(stream, position('@' IN stream) + 1) END AS feed FROM env
)
SELECT "partition", "offset",
       CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.b') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.b') AS DOUBLE) END AS bid_price,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.B') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.B') AS DOUBLE) END AS bid_qty,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.a') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.a') AS DOUBLE) END AS ask_price,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.A') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.A') AS DOUBLE) END AS ask_qty,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.E') AS BIGINT)) AS event_ts
FROM feeds
WHERE feed = 'bookTicker'
