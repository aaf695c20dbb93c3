-- Exchange candles where they arrived, own candles from trades counted once elsewhere, quiet minutes of up to a day filled.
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
once AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, id ORDER BY "timestamp", "partition", "offset") AS arrival FROM trades WHERE id IS NOT NULL
),
own AS (
    SELECT t_ms - ((t_ms % 60000) + 60000) % 60000 AS ms, symbol, first(price ORDER BY t_ms, id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t_ms, id) AS close, CAST(sum(quantity_dec) AS DOUBLE) AS volume, 'own' AS source
    FROM once WHERE arrival = 1 GROUP BY 1, 2
),
krec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS kjs FROM kline_records
),
klines AS (
    SELECT "timestamp", "partition", "offset", json_extract_string(kjs, '$.data.k.s') AS symbol, try_cast(json_extract_string(kjs, '$.data.k.t') AS BIGINT) AS k_ms,
           CASE WHEN isfinite(try_cast(json_extract_string(kjs, '$.data.k.o') AS DOUBLE)) THEN try_cast(json_extract_string(kjs, '$.data.k.o') AS DOUBLE) END AS open,
           CASE WHEN isfinite(try_cast(json_extract_string(kjs, '$.data.k.h') AS DOUBLE)) THEN try_cast(json_extract_string(kjs, '$.data.k.h') AS DOUBLE) END AS high,
           CASE WHEN isfinite(try_cast(json_extract_string(kjs, '$.data.k.l') AS DOUBLE)) THEN try_cast(json_extract_string(kjs, '$.data.k.l') AS DOUBLE) END AS low,
           CASE WHEN isfinite(try_cast(json_extract_string(kjs, '$.data.k.c') AS DOUBLE)) THEN try_cast(json_extract_string(kjs, '$.data.k.c') AS DOUBLE) END AS close,
           CASE WHEN isfinite(try_cast(json_extract_string(kjs, '$.data.k.v') AS DOUBLE)) THEN try_cast(json_extract_string(kjs, '$.data.k.v') AS DOUBLE) END AS volume
    FROM krec
    WHERE json_type(kjs) = 'OBJECT' AND json_type(kjs, '$.data.k.x') = 'BOOLEAN' AND CAST(json_extract(kjs, '$.data.k.x') AS BOOLEAN)
      AND json_extract_string(kjs, '$.data.k.i') = '1m' AND json_type(kjs, '$.data.k.s') = 'VARCHAR'
),
complete AS (
    SELECT *, k_ms - ((k_ms % 60000) + 60000) % 60000 AS ms FROM klines
    WHERE k_ms IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
exchange AS (
    SELECT ms, symbol, open, high, low, close, volume, 'exchange' AS source FROM complete
    QUALIFY row_number() OVER (PARTITION BY ms, symbol ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
best AS (
    SELECT * FROM exchange UNION ALL SELECT * FROM own ANTI JOIN exchange USING (ms, symbol)
),
stepped AS (
    SELECT *, (lead(ms) OVER (PARTITION BY symbol ORDER BY ms) - ms) // 60000 AS step FROM best
),
filled AS (
    SELECT *, unnest(range(CASE WHEN step <= 1440 THEN step ELSE 1 END)) AS i FROM stepped
)
SELECT to_timestamp(0) + to_milliseconds(ms + i * 60000) AS window_start, symbol,
       CASE WHEN i > 0 THEN close ELSE open END AS open, CASE WHEN i > 0 THEN close ELSE high END AS high,
       CASE WHEN i > 0 THEN close ELSE low END AS low, close, CASE WHEN i > 0 THEN 0.0 ELSE volume END AS volume,
       CASE WHEN i > 0 THEN 'filled' ELSE source END AS source
FROM filled
