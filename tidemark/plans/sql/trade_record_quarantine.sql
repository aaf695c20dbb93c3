-- Trade-topic records that cannot become trades, with the first failing reason.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM trade_records
),
env AS (
    SELECT *,
           CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.stream') = 'VARCHAR' THEN json_extract_string(js, '$.stream') END AS stream,
           CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol
    FROM rec
),
feeds AS (
    SELECT *, CASE WHEN position('@' IN stream) > 0 THEN substr(stream, position('@' IN stream) + 1) END AS feed FROM env
),
judged AS (
    SELECT "partition", "offset",
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
                WHEN stream IS NULL THEN 'no_stream'
                WHEN feed IS NULL OR feed NOT IN ('aggTrade', 'trade') THEN 'other_feed'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN try_cast(json_extract_string(js, '$.data.T') AS BIGINT) IS NULL THEN 'bad_time'
                WHEN NOT coalesce(isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)), false) THEN 'bad_price'
                WHEN NOT coalesce(isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)), false) THEN 'bad_quantity'
           END AS reason
    FROM feeds
)
SELECT * FROM judged WHERE reason IS NOT NULL
