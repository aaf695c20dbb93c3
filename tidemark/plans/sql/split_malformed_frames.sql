-- Every frame marked good or bad with the first reason: null, not_json, not_object.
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
SELECT "offset", CASE WHEN frame IS NULL THEN 'null' WHEN js IS NULL THEN 'not_json' WHEN NOT is_object THEN 'not_object' END IS NULL AS good, CASE WHEN frame IS NULL THEN 'null' WHEN js IS NULL THEN 'not_json' WHEN NOT is_object THEN 'not_object' END AS reason
FROM framed
