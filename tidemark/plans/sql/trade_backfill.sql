-- Ranges of aggregate trade ids that never arrived, between two that did.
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
ids AS (
    SELECT symbol, try_cast(json_extract_string(js, '$.data.a') AS BIGINT) AS id, min(try_cast(json_extract_string(js, '$.data.T') AS BIGINT)) AS t_ms
    FROM feeds WHERE feed = 'aggTrade' AND symbol IS NOT NULL AND try_cast(json_extract_string(js, '$.data.a') AS BIGINT) IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, lead(id) OVER (PARTITION BY symbol ORDER BY id) AS next_id, lead(t_ms) OVER (PARTITION BY symbol ORDER BY id) AS next_ms FROM ids
)
SELECT symbol, id + 1 AS first_missing_id, next_id - 1 AS last_missing_id, next_id - id - 1 AS missing,
       to_timestamp(0) + to_milliseconds(t_ms) AS before_ts, to_timestamp(0) + to_milliseconds(next_ms) AS after_ts
FROM pairs WHERE next_id > id + 1
