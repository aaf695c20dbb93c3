-- Frames and frames per second per feed over one-minute windows of landing time.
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
)
SELECT make_timestamptz(epoch_us(ingest_ts) - ((epoch_us(ingest_ts) % 60000000) + 60000000) % 60000000) AS window_start, feed, count(*) AS messages, count(*) / 60.0 AS rate
FROM framed
GROUP BY 1, 2
