-- Per symbol: trades, trades later than 60 s at the broker, and lateness extremes and mean.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM trade_records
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
t AS (
    SELECT symbol, epoch_ms("timestamp") - try_cast(json_extract_string(js, '$.data.T') AS BIGINT) AS lateness_ms
    FROM feeds
    WHERE feed IN ('aggTrade', 'trade') AND symbol IS NOT NULL AND try_cast(json_extract_string(js, '$.data.T') AS BIGINT) IS NOT NULL
)
SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE lateness_ms > 60000) AS late_trades,
       min(lateness_ms) AS min_lateness_ms, max(lateness_ms) AS max_lateness_ms, avg(lateness_ms) AS avg_lateness_ms
FROM t
GROUP BY 1
