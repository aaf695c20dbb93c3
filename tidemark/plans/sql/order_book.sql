-- The levels that stand after all book changes, ranked from the best price of each side.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM depth_records
),
env AS (
    SELECT *,
           CASE WHEN json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream,
           CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol
    FROM rec WHERE json_type(js) = 'OBJECT'
),
feeds AS (
    SELECT *, CASE WHEN position('@' IN stream) > 0 THEN substr(stream, position('@' IN stream) + 1) END AS feed FROM env
),
updates AS (
    SELECT *, try_cast(json_extract_string(js, '$.data.u') AS BIGINT) AS update_id FROM feeds WHERE feed = 'depth@100ms' AND symbol IS NOT NULL
),
sides AS (
    SELECT *, 'bid' AS side, '$.data.b' AS path FROM updates WHERE json_type(js, '$.data.b') = 'ARRAY'
    UNION ALL
    SELECT *, 'ask' AS side, '$.data.a' AS path FROM updates WHERE json_type(js, '$.data.a') = 'ARRAY'
),
entries AS (
    SELECT symbol, side, update_id, "timestamp", "partition", "offset", UNNEST(range(CAST(json_array_length(js, path) AS BIGINT))) AS i, js, path
    FROM sides WHERE update_id IS NOT NULL
),
levels AS (
    SELECT *, try_cast(json_extract_string(js, path || '[' || i || '][0]') AS DOUBLE) AS price,
           try_cast(json_extract_string(js, path || '[' || i || '][1]') AS DOUBLE) AS quantity
    FROM entries
),
newest AS (
    SELECT * FROM levels WHERE isfinite(price) AND isfinite(quantity)
    QUALIFY row_number() OVER (PARTITION BY symbol, side, price ORDER BY update_id DESC, "timestamp" DESC, "partition" DESC, "offset" DESC, i DESC) = 1
)
SELECT symbol, side, CAST(row_number() OVER (PARTITION BY symbol, side ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS INTEGER) AS rank,
       price, quantity, update_id
FROM newest WHERE quantity <> 0
