-- Sliding five-minute windows with at least ten errors that arrived within ten minutes.
WITH placed AS (
    SELECT *, date_trunc('minute', occurred_at) - to_minutes(unnest(range(5))) AS window_start
    FROM error_captures
    WHERE received_at <= occurred_at + INTERVAL 10 MINUTES
)
SELECT project_id, environment, window_start, count(DISTINCT capture_id) AS event_count,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM placed
GROUP BY ALL
HAVING event_count >= 10
