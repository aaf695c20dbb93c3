-- Current best bid and ask per symbol by event time, broker time, partition, offset.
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
q AS (
    SELECT symbol, try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms, "timestamp", "partition", "offset",
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.b') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.b') AS DOUBLE) END AS bid_price, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.B') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.B') AS DOUBLE) END AS bid_qty, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.a') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.a') AS DOUBLE) END AS ask_price, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.A') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.A') AS DOUBLE) END AS ask_qty
    FROM feeds WHERE feed = 'bookTicker' AND symbol IS NOT NULL
)
SELECT symbol, arg_max_null(bid_price, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS bid_price, arg_max_null(bid_qty, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS bid_qty,
       arg_max_null(ask_price, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS ask_price, arg_max_null(ask_qty, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS ask_qty,
       to_timestamp(0) + to_milliseconds(max(e_ms)) AS quote_ts
FROM q WHERE e_ms IS NOT NULL
GROUP BY 1
