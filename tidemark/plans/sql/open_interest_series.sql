-- Per symbol and minute of E: the latest open interest reading and the number of readings.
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
    WHERE feed IN ('openInterest') AND symbol IS NOT NULL
),
r AS (
    SELECT symbol, e_ms, "timestamp", "partition", "offset", CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.oi') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.oi') AS DOUBLE) END AS oi
    FROM ev WHERE e_ms IS NOT NULL
)
SELECT to_timestamp(0) + to_milliseconds(e_ms - ((e_ms % 60000) + 60000) % 60000) AS window_start, symbol, arg_max_null(oi, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS open_interest, count(*) AS samples
FROM r
WHERE oi IS NOT NULL
GROUP BY 1, 2
