-- The first ten records of every topic by broker time, then partition, then offset.
WITH recs AS (
    SELECT * FROM trade_records UNION ALL SELECT * FROM depth_records
    UNION ALL SELECT * FROM kline_records UNION ALL SELECT * FROM other_records
),
top AS (
    SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") <= 10
),
rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM top
)
SELECT topic, "timestamp", "partition", "offset",
       CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.symbol') END AS symbol,
       CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.stream') END AS stream,
       try(decode(value)) AS text
FROM rec
