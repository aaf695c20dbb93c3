-- One-minute candles of the aggregate trades among the landed frames; open and close by trade time, then landing position.
WITH parsed AS (
    SELECT "offset", CASE WHEN json_valid(frame) THEN frame END AS js FROM ws_frames
),
named AS (
    SELECT *, json_extract_string(js, '$.stream') AS stream FROM parsed WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.stream') = 'VARCHAR'
),
numbers AS (
    SELECT "offset", upper(split_part(stream, '@', 1)) AS symbol, try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) AS price,
           try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) AS quantity, try_cast(json_extract_string(js, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) AS t
    FROM named WHERE regexp_full_match(stream, '[^@]*@aggTrade')
),
trades AS (
    SELECT *, CAST(floor(t) AS BIGINT) AS t_ms FROM numbers WHERE isfinite(price) AND isfinite(quantity) AND isfinite(t)
)
SELECT to_timestamp(0) + to_milliseconds(t_ms - ((t_ms % 60000) + 60000) % 60000) AS window_start, symbol,
       first(price ORDER BY t_ms, "offset") AS open, max(price) AS high, min(price) AS low, last(price ORDER BY t_ms, "offset") AS close,
       CAST(sum(quantity_dec) AS DOUBLE) AS volume, count(*) AS trades_count
FROM trades GROUP BY 1, 2
