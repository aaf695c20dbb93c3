-- Frames per second of landing time, the rate and the running total of all frames.
WITH agg AS (
    SELECT make_timestamptz(epoch_us(ingest_ts) - ((epoch_us(ingest_ts) % 1000000) + 1000000) % 1000000) AS window_start, count(*) AS messages
    FROM ws_frames GROUP BY 1
)
SELECT window_start, messages, messages / 1.0 AS rate,
       CAST(sum(messages) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_messages
FROM agg
