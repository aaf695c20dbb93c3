-- Closed exchange candles of the 1m interval, missing numbers as zero, symbol from k.s.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM kline_records
),
env AS (
    SELECT * FROM rec
    WHERE json_type(js) = 'OBJECT'
      AND json_type(js, '$.data.k') = 'OBJECT'
      AND len(json_keys(js, '$.data.k')) > 0
      AND json_type(js, '$.data.k.x') = 'BOOLEAN' AND CAST(json_extract(js, '$.data.k.x') AS BOOLEAN)
      AND json_type(js, '$.data.k.i') = 'VARCHAR' AND json_extract_string(js, '$.data.k.i') = '1m'
)
SELECT "partition", "offset",
       to_timestamp(0) + to_milliseconds(coalesce(try_cast(json_extract_string(js, '$.data.k.t') AS BIGINT), 0)) AS window_start,
       coalesce(CASE WHEN json_type(js, '$.data.k.s') = 'VARCHAR' THEN json_extract_string(js, '$.data.k.s') END, '') AS symbol,
       coalesce(CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE) END, 0) AS open,
       coalesce(CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE) END, 0) AS high,
       coalesce(CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE) END, 0) AS low,
       coalesce(CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE) END, 0) AS close,
       coalesce(CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE) END, 0) AS volume,
       coalesce(try_cast(json_extract_string(js, '$.data.k.n') AS BIGINT), 0) AS trades
FROM env
