-- Every record of the four topics, unchanged, with the UTC date of its broker time.
WITH recs AS (
    SELECT * FROM trade_records UNION ALL SELECT * FROM depth_records
    UNION ALL SELECT * FROM kline_records UNION ALL SELECT * FROM other_records
)
SELECT key, value, topic, "partition", "offset", "timestamp", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS record_date
FROM recs
