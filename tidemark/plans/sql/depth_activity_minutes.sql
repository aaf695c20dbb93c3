-- Order-book churn per symbol and minute of T: updates, changed levels, removals, empty updates.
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
),
d AS (
    SELECT symbol,
           try_cast(json_extract_string(js, '$.data.T') AS BIGINT) AS t_ms,
           CASE WHEN json_type(js, '$.data.b') = 'ARRAY' THEN CAST(json_extract(js, '$.data.b') AS JSON[]) ELSE [] END AS bids,
           CASE WHEN json_type(js, '$.data.a') = 'ARRAY' THEN CAST(json_extract(js, '$.data.a') AS JSON[]) ELSE [] END AS asks
    FROM feeds
    WHERE starts_with(feed, 'depth') AND symbol IS NOT NULL
),
c AS (
    SELECT symbol, t_ms, len(bids) AS nb, len(asks) AS na,
           len(list_filter(bids, lambda x: try_cast(json_extract_string(x, '$[1]') AS DOUBLE) = 0))
           + len(list_filter(asks, lambda x: try_cast(json_extract_string(x, '$[1]') AS DOUBLE) = 0)) AS nr
    FROM d WHERE t_ms IS NOT NULL
)
SELECT to_timestamp(0) + to_milliseconds(t_ms - ((t_ms % 60000) + 60000) % 60000) AS window_start, symbol,
       count(*) AS updates,
       CAST(sum(nb) AS BIGINT) AS bid_changes,
       CAST(sum(na) AS BIGINT) AS ask_changes,
       CAST(sum(nr) AS BIGINT) AS removals,
       count(*) FILTER (WHERE nb + na = 0) AS empty_updates
FROM c
GROUP BY 1, 2
