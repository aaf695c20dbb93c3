-- Frames, first and last landing time, duration and mean rate per feed.
WITH fr AS (
    SELECT *, CASE WHEN json_valid(frame) THEN frame END AS js
    FROM ws_frames
),
parsed AS (
    SELECT *,
           json_type(js) = 'OBJECT' AS is_object,
           CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream_text
    FROM fr
),
framed AS (
    SELECT *, CASE WHEN is_object AND position('@' IN stream_text) > 0 THEN substr(stream_text, position('@' IN stream_text) + 1) END AS feed
    FROM parsed
),
agg AS (
    SELECT feed, count(*) AS messages, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
    FROM framed GROUP BY 1
)
SELECT feed, messages, first_ts, last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0 AS duration_seconds,
       CASE WHEN epoch_us(last_ts) = epoch_us(first_ts) THEN 0.0 ELSE messages / ((epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0) END AS mean_rate
FROM agg
