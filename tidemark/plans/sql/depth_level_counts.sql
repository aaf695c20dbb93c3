-- Bid and ask levels carried by each order-book change (absent or non-array sides count 0).
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM depth_records
),
env AS (
    SELECT *,
           CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream,
           CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol
    FROM rec WHERE json_type(js) = 'OBJECT'
),
feeds AS (
    SELECT *, CASE WHEN position('@' IN stream) > 0 THEN substr(stream, position('@' IN stream) + 1) END AS feed FROM env
)
SELECT "partition", "offset", symbol,
       CAST(CASE WHEN json_type(js, '$.data.b') = 'ARRAY' THEN json_array_length(js, '$.data.b') ELSE 0 END AS INTEGER) AS bid_levels,
       CAST(CASE WHEN json_type(js, '$.data.a') = 'ARRAY' THEN json_array_length(js, '$.data.a') ELSE 0 END AS INTEGER) AS ask_levels,
       to_timestamp(0) + to_milliseconds(try_cast(json_extract_string(js, '$.data.T') AS BIGINT)) AS event_ts
FROM feeds
WHERE starts_with(feed, 'depth')
