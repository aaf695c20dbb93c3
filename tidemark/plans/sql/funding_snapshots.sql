-- Per symbol and announced funding time: updates, first, last, lowest and highest rate.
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
    WHERE feed IN ('markPrice@1s', 'fundingRate') AND symbol IS NOT NULL
),
r AS (
    SELECT symbol, e_ms, "timestamp", "partition", "offset",
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.r') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.r') AS DOUBLE) END AS rate,
           try_cast(json_extract_string(js, '$.data.T') AS BIGINT) AS t_ms
    FROM ev WHERE e_ms IS NOT NULL
)
SELECT symbol, to_timestamp(0) + to_milliseconds(t_ms) AS funding_ts,
       count(*) AS updates,
       arg_min_null(rate, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS first_rate,
       arg_max_null(rate, [e_ms, epoch_us("timestamp"), "partition", "offset"]) AS last_rate,
       min(rate) AS min_rate,
       max(rate) AS max_rate
FROM r
WHERE rate IS NOT NULL AND t_ms IS NOT NULL
GROUP BY 1, 2
