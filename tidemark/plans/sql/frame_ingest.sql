-- Routed envelopes of every well-formed frame.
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
SELECT "offset", CASE WHEN contains(coalesce(stream_text, 'unknown'), 'depth') THEN 'depth' WHEN contains(coalesce(stream_text, 'unknown'), 'trade') THEN 'trade' WHEN contains(coalesce(stream_text, 'unknown'), 'aggTrade') THEN 'trade' WHEN contains(coalesce(stream_text, 'unknown'), 'kline') THEN 'kline' ELSE 'other' END AS topic, upper(split_part(coalesce(stream_text, 'unknown'), '@', 1)) AS symbol, coalesce(stream_text, 'unknown') AS stream, coalesce(CAST(json_extract(js, '$.data') AS VARCHAR), '{}') AS data, epoch_ms(ingest_ts) AS ts
FROM framed
WHERE is_object
