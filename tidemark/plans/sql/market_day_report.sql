-- One row per symbol and UTC day: candle, turnover, liquidations, last funding rate and last open interest.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM trade_records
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
parsed AS (
    SELECT "partition", "offset", "timestamp", symbol,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.p') AS DOUBLE) END AS price,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.q') AS DOUBLE) END AS quantity,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.T') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.T') AS DOUBLE) END AS t,
           try_cast(json_extract_string(js, '$.data.p') AS DECIMAL(38, 18)) AS price_dec,
           try_cast(json_extract_string(js, '$.data.q') AS DECIMAL(38, 18)) AS quantity_dec,
           try_cast(json_extract_string(js, '$.data.a') AS BIGINT) AS id,
           CASE WHEN json_type(js, '$.data.m') = 'BOOLEAN' THEN CAST(json_extract(js, '$.data.m') AS BOOLEAN) END AS m
    FROM feeds WHERE feed = 'aggTrade' AND symbol IS NOT NULL
),
trades AS (
    SELECT *, CAST(floor(t) AS BIGINT) AS t_ms FROM parsed WHERE price IS NOT NULL AND quantity IS NOT NULL AND t IS NOT NULL
),
traded AS (
    SELECT CAST((to_timestamp(0) + to_milliseconds(t_ms)) AT TIME ZONE 'UTC' AS DATE) AS day, symbol,
           first(price ORDER BY t_ms, "partition", "offset") AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t_ms, "partition", "offset") AS close, CAST(sum(quantity_dec) AS DOUBLE) AS volume, sum(price * quantity) AS quote_volume
    FROM trades GROUP BY 1, 2
),
other AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js FROM other_records
),
told AS (
    SELECT "timestamp", "partition", "offset", json_extract_string(js, '$.symbol') AS symbol, split_part(json_extract_string(js, '$.stream'), '@', 2) AS feed,
           try_cast(json_extract_string(js, '$.data.E') AS BIGINT) AS e_ms,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.r') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.r') AS DOUBLE) END AS rate,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.oi') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.oi') AS DOUBLE) END AS oi,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.o.p') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.o.p') AS DOUBLE) END
           * CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.o.q') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.o.q') AS DOUBLE) END AS value
    FROM other
    WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.symbol') = 'VARCHAR' AND json_type(js, '$.stream') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(js, '$.stream'), '[^@]*@(forceOrder|fundingRate|openInterest)')
),
days AS (
    SELECT CAST((to_timestamp(0) + to_milliseconds(e_ms)) AT TIME ZONE 'UTC' AS DATE) AS day, symbol,
           sum(value) FILTER (feed = 'forceOrder') AS liquidated,
           last(rate ORDER BY e_ms, "timestamp", "partition", "offset") FILTER (feed = 'fundingRate' AND rate IS NOT NULL) AS funding_rate,
           last(oi ORDER BY e_ms, "timestamp", "partition", "offset") FILTER (feed = 'openInterest' AND oi IS NOT NULL) AS open_interest
    FROM told
    WHERE e_ms IS NOT NULL AND CASE feed WHEN 'forceOrder' THEN value WHEN 'fundingRate' THEN rate ELSE oi END IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, symbol, open, high, low, close, volume, quote_volume, CASE WHEN volume <> 0 THEN quote_volume / volume END AS vwap,
       liquidated, funding_rate, open_interest
FROM traded FULL OUTER JOIN days USING (day, symbol)
