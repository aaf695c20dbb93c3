-- Runs of landed frames without a silence of more than a minute.
WITH ordered AS (
    SELECT frame, ingest_ts, lag(ingest_ts) OVER (ORDER BY ingest_ts) AS previous FROM ws_frames
),
numbered AS (
    SELECT *, sum(CASE WHEN previous IS NULL OR ingest_ts - previous > INTERVAL 60 SECOND THEN 1 ELSE 0 END) OVER (ORDER BY ingest_ts RANGE UNBOUNDED PRECEDING) AS run
    FROM ordered
),
seconds AS (
    SELECT run, date_trunc('second', ingest_ts) AS second, count(*) AS n, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
           count(*) FILTER (frame IS NULL OR NOT json_valid(frame) OR coalesce(json_type(CASE WHEN json_valid(frame) THEN frame END), '') <> 'OBJECT') AS bad
    FROM numbered GROUP BY ALL
),
runs AS (
    SELECT min(first_ts) AS run_start, max(last_ts) AS run_end, CAST(sum(n) AS BIGINT) AS messages, CAST(sum(bad) AS BIGINT) AS malformed, max(n) AS peak_rate
    FROM seconds GROUP BY run
),
timed AS (SELECT *, (epoch_us(run_end) - epoch_us(run_start)) / 1000000.0 AS seconds FROM runs)
SELECT run_start, run_end, messages, malformed, seconds AS duration_seconds,
       CASE WHEN seconds > 0 THEN messages / seconds ELSE 0.0 END AS mean_rate, peak_rate
FROM timed
