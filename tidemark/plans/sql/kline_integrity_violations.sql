-- Closed exchange candles that break a candle law, with the laws broken in order.
WITH rec AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS js
    FROM kline_records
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
k AS (
    SELECT "partition", "offset", symbol, json_extract_string(js, '$.data.k.i') AS interval,
           CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.o') AS DOUBLE) END AS o, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.h') AS DOUBLE) END AS h, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.l') AS DOUBLE) END AS l, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.c') AS DOUBLE) END AS c, CASE WHEN isfinite(try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE)) THEN try_cast(json_extract_string(js, '$.data.k.v') AS DOUBLE) END AS v,
           try_cast(json_extract_string(js, '$.data.k.t') AS BIGINT) AS t,
           try_cast(json_extract_string(js, '$.data.k.T') AS BIGINT) AS t_end,
           try_cast(json_extract_string(js, '$.data.k.n') AS BIGINT) AS n
    FROM feeds
    WHERE starts_with(feed, 'kline_') AND json_type(js, '$.data.k.x') = 'BOOLEAN' AND CAST(json_extract(js, '$.data.k.x') AS BOOLEAN)
),
checked AS (
    SELECT "partition", "offset", symbol, interval, to_timestamp(0) + to_milliseconds(t) AS window_start,
           list_filter([
               CASE WHEN NOT (l <= o AND o <= h) THEN 'open_range' END,
               CASE WHEN NOT (l <= c AND c <= h) THEN 'close_range' END,
               CASE WHEN NOT (v >= 0) THEN 'negative_volume' END,
               CASE WHEN NOT (t < t_end) THEN 'bad_window' END,
               CASE WHEN n IS NOT NULL AND n < 0 THEN 'negative_trades' END
           ], lambda x: x IS NOT NULL) AS violations
    FROM k
    WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL AND t IS NOT NULL AND t_end IS NOT NULL
)
SELECT * FROM checked WHERE len(violations) > 0
