-- Aggregate trades with a notional of at least 10000 and the symbol's last price one and five minutes later.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM trade_records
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
    SELECT "partition", "offset", "timestamp", symbol,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS price,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) END AS quantity,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.T') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) END AS t,
           try_cast(json_extract_string(js, '$.data.p') AS DECIMAL(38, 18)) AS price_dec,
           try_cast(json_extract_string(js, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           try_cast(json_extract_string(js, '$.data.a') AS BIGINT) AS id,
           CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS m
    FROM feeds WHERE feed = 'aggTrade' AND symbol IS NOT NULL
),
trades AS (
    SELECT *, CAST(floor(t) AS BIGINT) AS t_ms FROM parsed WHERE price IS NOT NULL AND quantity IS NOT NULL AND t IS NOT NULL
),
whales AS (
    SELECT t.*, price * quantity AS notional, e.end_ms
    FROM trades t JOIN (SELECT symbol, max(t_ms) AS end_ms FROM trades GROUP BY 1) e USING (symbol)
    WHERE price * quantity >= 10000
),
prices AS (
    SELECT symbol, t_ms, last(price ORDER BY "partition", "offset") AS price, last(price_dec ORDER BY "partition", "offset") AS price_dec
    FROM trades GROUP BY ALL
),
after_1 AS (
    SELECT w."partition", w."offset", p.price, p.price_dec
    FROM whales w ASOF JOIN prices p ON w.symbol = p.symbol AND w.t_ms + 60000 >= p.t_ms
    WHERE w.end_ms > w.t_ms + 60000
),
after_5 AS (
    SELECT w."partition", w."offset", p.price, p.price_dec
    FROM whales w ASOF JOIN prices p ON w.symbol = p.symbol AND w.t_ms + 300000 >= p.t_ms
    WHERE w.end_ms > w.t_ms + 300000
)
SELECT w."partition", w."offset", symbol, to_timestamp(0) + to_milliseconds(t_ms) AS event_ts, w.price, notional,
       a1.price AS price_1m, a5.price AS price_5m,
       CASE WHEN w.price_dec <> 0 AND m IS NOT NULL
            THEN CASE WHEN m THEN -1 ELSE 1 END * 10000 * CAST(a1.price_dec - w.price_dec AS DOUBLE) / CAST(w.price_dec AS DOUBLE) END AS move_1m_bps,
       CASE WHEN w.price_dec <> 0 AND m IS NOT NULL
            THEN CASE WHEN m THEN -1 ELSE 1 END * 10000 * CAST(a5.price_dec - w.price_dec AS DOUBLE) / CAST(w.price_dec AS DOUBLE) END AS move_5m_bps
FROM whales w
LEFT JOIN after_1 a1 ON w."partition" = a1."partition" AND w."offset" = a1."offset"
LEFT JOIN after_5 a5 ON w."partition" = a5."partition" AND w."offset" = a5."offset"
