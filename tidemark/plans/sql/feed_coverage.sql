-- Per topic and feed type: records, distinct symbols and time range.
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
)
SELECT topic, feed, count(*) AS records, count(DISTINCT symbol) AS symbols, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM feeds
GROUP BY 1, 2
