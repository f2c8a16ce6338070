-- Each attempt's outcome, its run of failures, and why its batch was let go.
WITH judged AS (
    SELECT *, CASE
               WHEN http_status BETWEEN 200 AND 299 THEN 'delivered'
               WHEN http_status BETWEEN 400 AND 499 AND http_status NOT IN (408, 429) THEN 'rejected'
               ELSE 'failed'
           END AS outcome
    FROM delivery_attempts
), runs AS (
    SELECT *, count(*) FILTER (outcome <> 'failed')
              OVER (PARTITION BY install_id, endpoint ORDER BY attempted_at, attempt_id) AS run
    FROM judged
), streaks AS (
    SELECT *, count(*) FILTER (outcome = 'failed')
              OVER (PARTITION BY install_id, endpoint, run ORDER BY attempted_at, attempt_id) AS failure_streak
    FROM runs
)
SELECT attempt_id, outcome, failure_streak,
       CASE
           WHEN outcome = 'rejected' THEN 'rejected'
           WHEN outcome = 'failed' AND endpoint IN ('spans', 'changes') THEN 'not_retried'
           WHEN outcome = 'failed' AND failure_streak % 5 = 0
                AND endpoint IN ('performance_samples', 'custom_metrics', 'infrastructure_metrics') THEN 'gave_up'
       END AS drop_reason
FROM streaks
