-- First changed bid and ask price of every depth record; every record gives a row.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM depth_records
)
SELECT "partition", "offset",
       json_extract_string(js, '$.symbol') AS symbol,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.b[0][0]') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.b[0][0]') AS DOUBLE) END AS bid_price,
       CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.a[0][0]') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.a[0][0]') AS DOUBLE) END AS ask_price,
       "timestamp" AS kafka_timestamp
FROM rec
