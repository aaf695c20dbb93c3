-- Interval label, close, volume and closed / in-progress status of candles at fifteen intervals.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM kline_records
),
env AS (
    SELECT *, CASE WHEN json_type(js, '$.data.k.i') = 'VARCHAR' THEN json_extract_string(js, '$.data.k.i') END AS interval
    FROM rec WHERE json_type(js) = 'OBJECT'
)
SELECT "partition", "offset",
       CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
       interval,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE) END AS close,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE) END AS volume,
       CASE WHEN json_type(js, '$.data.k.x') = 'BOOLEAN' AND CAST(json_extract(js, '$.data.k.x') AS BOOLEAN) THEN 'closed' ELSE 'in_progress' END AS status
FROM env
WHERE interval IN ('1m', '3m', '5m', '15m', '30m', '1h', '2h', '4h', '6h', '8h', '12h', '1d', '3d', '1w', '1M')
