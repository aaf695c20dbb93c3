-- Exchange candle snapshots of every interval, typed (one row per kline_* record).
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM kline_records
),
env AS (
    SELECT *, CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream
    FROM rec WHERE json_type(js) = 'OBJECT'
)
SELECT "partition", "offset",
       CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
       json_extract_string(js, '$.data.k.i') AS interval,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.k.t') AS BIGINT)) AS window_start,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.k.T') AS BIGINT)) AS window_end,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE) END AS open,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE) END AS high,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE) END AS low,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE) END AS close,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE) END AS volume,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.q') AS DOUBLE) END AS quote_volume,
       try_cast(json_extract_string(js, '$.data.k.n') AS BIGINT) AS trades,
       CASE WHEN json_type(js, '$.data.k.x') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.k.x') AS BOOLEAN) END AS is_candle_closed
FROM env
WHERE position('@' IN stream) > 0 AND starts_with(substr(stream, position('@' IN stream) + 1), 'kline_')
