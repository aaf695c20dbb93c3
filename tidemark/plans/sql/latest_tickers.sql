-- Latest 24-hour ticker figures per symbol from ticker and mini-ticker messages.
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
    SELECT symbol, feed, try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms, "timestamp", "partition", "offset",
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.c') AS DOUBLE) END AS close, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.P') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.P') AS DOUBLE) END AS change_pct, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.v') AS DOUBLE) END AS volume_24h
    FROM feeds WHERE feed IN ('ticker', 'miniTicker') AND symbol IS NOT NULL
)
SELECT symbol, arg_max_null(feed, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS feed, arg_max_null(close, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS close, arg_max_null(change_pct, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS change_pct,
       arg_max_null(volume_24h, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS volume_24h, to_timestamp(0) + to_milliseconds(max(e_ms)) AS ticker_ts
FROM q WHERE e_ms IS NOT NULL
GROUP BY 1
