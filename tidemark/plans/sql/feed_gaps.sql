-- Silences longer than 60 s between consecutive records of a symbol in a topic.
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
ordered AS (
    SELECT topic, symbol,
           lag("timestamp") OVER (PARTITION BY topic, symbol ORDER BY "timestamp", "partition", "offset") AS gap_start,
           "timestamp" AS gap_end
    FROM feeds WHERE symbol IS NOT NULL
)
SELECT topic, symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM ordered
WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 60
