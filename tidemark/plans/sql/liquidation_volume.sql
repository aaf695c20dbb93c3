-- Liquidated orders, quantity and notional per symbol, minute of E and side (BUY or SELL).
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM other_records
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
ev AS (
    SELECT *, try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms
    FROM feeds
    WHERE feed IN ('forceOrder') AND symbol IS NOT NULL
),
o AS (
    SELECT symbol, e_ms,
           CASE WHEN json_type(js, '$.data.o.S') = 'VARCHAR' THEN json_extract_string(js, '$.data.o.S') END AS side,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.o.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.o.q') AS DOUBLE) END AS q,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.o.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.o.p') AS DOUBLE) END AS p
    FROM ev WHERE e_ms IS NOT NULL
)
SELECT to_timestamp(0) + to_milliseconds(e_ms - ((e_ms % 60000) + 60000) % 60000) AS window_start, symbol, side, count(*) AS orders, sum(q) AS quantity, sum(p * q) AS notional
FROM o
WHERE side IN ('BUY', 'SELL') AND q IS NOT NULL AND p IS NOT NULL
GROUP BY 1, 2, 3
