-- Groups of two or more records sharing topic and byte-identical value.
WITH recs AS (
    SELECT * FROM trade_records UNION ALL SELECT * FROM depth_records
    UNION ALL SELECT * FROM kline_records UNION ALL SELECT * FROM other_records
),
g AS (
    SELECT topic,
           arg_min_null("partition", [epoch_us("timestamp"), "partition", "offset"]) AS first_partition,
           arg_min_null("offset", [epoch_us("timestamp"), "partition", "offset"]) AS first_offset,
           count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM recs WHERE value IS NOT NULL
    GROUP BY topic, value
)
SELECT * FROM g WHERE copies >= 2
