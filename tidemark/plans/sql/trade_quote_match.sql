-- Every aggregate trade with the latest best quote not after it, by event time, broker time, partition, offset.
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
other AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM other_records
),
quotes AS (
    SELECT json_extract_string(js, '$.symbol') AS symbol, try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.b') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.b') AS DOUBLE) END AS bid,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.a') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.a') AS DOUBLE) END AS ask,
           try_cast(json_extract_string(js, '$.data.b') AS DECIMAL(38, 18)) AS bid_dec, try_cast(json_extract_string(js, '$.data.a') AS DECIMAL(38, 18)) AS ask_dec,
           "timestamp", "partition", "offset"
    FROM other
    WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.symbol') = 'VARCHAR' AND json_type(js, '$.stream') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(js, '$.stream'), '[^@]*@bookTicker')
),
in_force AS (
    SELECT symbol, e_ms, last(bid ORDER BY "timestamp", "partition", "offset") AS bid, last(ask ORDER BY "timestamp", "partition", "offset") AS ask,
           last(bid_dec ORDER BY "timestamp", "partition", "offset") AS bid_dec, last(ask_dec ORDER BY "timestamp", "partition", "offset") AS ask_dec
    FROM quotes WHERE e_ms IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
    GROUP BY ALL
),
matched AS (
    SELECT t.*, q.e_ms, q.bid, q.ask, q.bid_dec, q.ask_dec FROM trades t ASOF LEFT JOIN in_force q ON t.symbol = q.symbol AND t.t_ms >= q.e_ms
)
SELECT "partition", "offset", symbol, to_timestamp(0) + to_milliseconds(t_ms) AS event_ts, price, quantity, bid, ask, t_ms - e_ms AS quote_age_ms,
       CASE WHEN bid_dec + ask_dec <> 0 AND m IS NOT NULL
            THEN CASE WHEN m THEN -1 ELSE 1 END * 10000 * CAST(price_dec + price_dec - bid_dec - ask_dec AS DOUBLE) / CAST(bid_dec + ask_dec AS DOUBLE) END AS cost_bps
FROM matched
