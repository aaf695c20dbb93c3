-- Stream name and payload of every frame; defaults for objects, nulls for malformed frames.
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
SELECT "offset",
       CASE WHEN is_object THEN coalesce(stream_text, 'unknown') END AS stream,
       CASE WHEN is_object THEN coalesce(CAST(json_extract(js, '$.data') AS VARCHAR), '{}') END AS data
FROM framed
