-- Newest snapshot of every exchange candle per symbol, interval and start.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM kline_records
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
k AS (
    SELECT symbol,
           CASE WHEN json_type(js, '$.data.k.i') = 'VARCHAR' THEN json_extract_string(js, '$.data.k.i') END AS interval,
           try_cast(json_extract_string(js, '$.data.k.t') AS BIGINT) AS t_ms,
           try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms, "timestamp", "partition", "offset",
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE) END AS open, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE) END AS high, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE) END AS low, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE) END AS close, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE) END AS volume,
           try_cast(json_extract_string(js, '$.data.k.n') AS BIGINT) AS trades,
           CASE WHEN json_type(js, '$.data.k.x') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.k.x') AS BOOLEAN) END AS is_candle_closed
    FROM feeds
    WHERE starts_with(feed, 'kline_') AND symbol IS NOT NULL
)
SELECT symbol, interval, to_timestamp(0) + to_milliseconds(t_ms) AS window_start,
       arg_max_null(open, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS open, arg_max_null(high, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS high, arg_max_null(low, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS low,
       arg_max_null(close, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS close, arg_max_null(volume, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS volume, arg_max_null(trades, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS trades,
       arg_max_null(is_candle_closed, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS is_candle_closed
FROM k
WHERE interval IS NOT NULL AND t_ms IS NOT NULL
GROUP BY 1, 2, 3
