-- Per symbol and minute: last trade price minus last mark price, and that gap in basis points.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM trade_records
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
    SELECT "partition", "offset", "timestamp", symbol, feed,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS price,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) END AS quantity,
           try_cast(json_extract_string(js, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.T') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) END AS t,
           CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS is_buyer_maker
    FROM feeds
    WHERE feed IN ('aggTrade') AND symbol IS NOT NULL
),
trades AS (
    SELECT "partition", "offset", "timestamp", symbol, feed, price, quantity, quantity_dec, is_buyer_maker,
           CAST(floor(t) AS BIGINT) AS t_ms, price * quantity AS notional
    FROM parsed
    WHERE price IS NOT NULL AND quantity IS NOT NULL AND t IS NOT NULL
),
closes AS (
    SELECT to_timestamp(0) + to_milliseconds(t_ms - ((t_ms % 60000) + 60000) % 60000) AS window_start, symbol, arg_max_null(price, [t_ms, "partition", "offset"]) AS close
    FROM trades GROUP BY 1, 2
),
orec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM other_records
),
oenv AS (
    SELECT *,
           CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream,
           CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
           try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS p
    FROM orec WHERE json_type(js) = 'OBJECT'
),
marks AS (
    SELECT to_timestamp(0) + to_milliseconds(e_ms - ((e_ms % 60000) + 60000) % 60000) AS window_start, symbol, arg_max_null(p, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS mark_price
    FROM oenv
    WHERE position('@' IN stream) > 0 AND substr(stream, position('@' IN stream) + 1) = 'markPrice@1s'
      AND symbol IS NOT NULL AND p IS NOT NULL AND e_ms IS NOT NULL
    GROUP BY 1, 2
)
SELECT c.window_start, c.symbol, c.close, m.mark_price, c.close - m.mark_price AS basis,
       (c.close - m.mark_price) / m.mark_price * 10000 AS basis_bps
FROM closes c JOIN marks m ON c.window_start = m.window_start AND c.symbol = m.symbol
