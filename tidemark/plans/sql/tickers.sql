-- 24-hour ticker and mini-ticker messages: close, change percent, 24-hour volume.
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
       feed AS feed,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.c') AS DOUBLE) END AS close,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.P') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.P') AS DOUBLE) END AS change_pct,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.v') AS DOUBLE) END AS volume_24h,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.E') AS BIGINT)) AS event_ts
FROM feeds
WHERE feed IN ('ticker', 'miniTicker')
