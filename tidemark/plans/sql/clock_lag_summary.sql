-- Collector lag (ts - E) and broker lag (timestamp - ts) per topic and feed.
WITH recs AS (
    SELECT * FROM trade_records UNION ALL SELECT * FROM depth_records
    UNION ALL SELECT * FROM kline_records UNION ALL SELECT * FROM other_records
),
rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM recs
),
env AS (
    SELECT *,
           json_type(js) = 'OBJECT' AS is_envelope,
           CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream,
           CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol
    FROM rec
),
feeds AS (
    SELECT *, CASE WHEN position('@' IN stream) > 0 THEN substr(stream, position('@' IN stream) + 1) END AS feed FROM env
),
t AS (
    SELECT topic, feed,
           try_cast(json_extract_string(js, '$.ts') AS BIGINT) - try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS collector_lag_ms,
           epoch_ms("timestamp") - try_cast(json_extract_string(js, '$.ts') AS BIGINT) AS broker_lag_ms
    FROM feeds
    WHERE stream IS NOT NULL AND try_cast(json_extract_string(js, '$.ts') AS BIGINT) IS NOT NULL
      AND try_cast(json_extract_string(js, '$.data.E') AS BIGINT) IS NOT NULL
)
SELECT topic, feed, count(*) AS records,
       min(collector_lag_ms) AS min_collector_lag_ms, max(collector_lag_ms) AS max_collector_lag_ms, avg(collector_lag_ms) AS avg_collector_lag_ms,
       min(broker_lag_ms) AS min_broker_lag_ms, max(broker_lag_ms) AS max_broker_lag_ms, avg(broker_lag_ms) AS avg_broker_lag_ms
FROM t
GROUP BY 1, 2
