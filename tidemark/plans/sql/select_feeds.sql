-- Frames of the depth@100ms, kline_1m and aggTrade feeds of every symbol.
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
SELECT "offset", stream_text AS stream
FROM framed
WHERE feed IN ('depth@100ms', 'kline_1m', 'aggTrade')
