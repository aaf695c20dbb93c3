-- Records whose broker key, envelope symbol and payload symbol disagree.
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
k AS (
    SELECT topic, "partition", "offset", try(decode(key)) AS key_text, symbol,
           CASE WHEN json_type(js, '$.data.s') = 'VARCHAR' THEN json_extract_string(js, '$.data.s') END AS data_symbol
    FROM feeds WHERE is_envelope
)
SELECT * FROM k
WHERE key_text IS DISTINCT FROM symbol OR (data_symbol IS NOT NULL AND data_symbol IS DISTINCT FROM symbol)
