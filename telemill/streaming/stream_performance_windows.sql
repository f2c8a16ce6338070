-- One-minute samples of the timings that arrived within ten minutes.
WITH calls AS (
    SELECT *, len(list_filter([50, 100, 250, 500, 1000, 2500, 5000, 10000], lambda b: duration_ms > b)) AS bucket
    FROM timings
    WHERE isfinite(duration_ms) AND received_at <= recorded_at + INTERVAL 10 MINUTES
), windows AS (
    SELECT project_id, transaction_name, date_trunc('minute', recorded_at) AS window_start,
           count(*) AS request_count, sum(duration_ms) AS duration_sum_ms,
           greatest(0, max(duration_ms)) AS max_duration_ms, histogram(bucket) AS counts
    FROM calls
    GROUP BY ALL
)
SELECT * EXCLUDE (counts), list_transform(range(9), lambda b: coalesce(counts[b], 0)::BIGINT) AS bucket_counts
FROM windows
