-- Aggregate trades, each once: the first copy of every symbol and trade id.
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
)
SELECT symbol, id AS trade_id, to_timestamp(0) + to_milliseconds(t_ms) AS event_ts, price, quantity, m AS is_buyer_maker
FROM trades WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY "timestamp", "partition", "offset") = 1
