-- Forced liquidation orders: side as given, quantity, price.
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
       json_extract_string(js, '$.data.o.S') AS side,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.o.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.o.q') AS DOUBLE) END AS quantity,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.o.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.o.p') AS DOUBLE) END AS price,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.E') AS BIGINT)) AS event_ts
FROM feeds
WHERE feed = 'forceOrder'
