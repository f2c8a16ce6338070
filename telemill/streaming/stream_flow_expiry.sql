-- The stretches of flows, split at pauses of more than 10 minutes, that have no root.
WITH paused AS (
    SELECT *, epoch_us(received_at)
              - lag(epoch_us(received_at)) OVER (PARTITION BY trace_id, project_id ORDER BY received_at) AS pause
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000)
              OVER (PARTITION BY trace_id, project_id ORDER BY received_at) AS stretch
    FROM paused
)
SELECT trace_id, project_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT span_id) AS span_count,
       last(span_id ORDER BY record_id) AS last_span_id,
       last(span_name ORDER BY record_id) AS last_span_name,
       CASE
           WHEN (SELECT epoch_us(max(received_at)) FROM spans) - epoch_us(max(received_at)) > 600000000 THEN 'expired'
           ELSE 'open'
       END AS status
FROM numbered
GROUP BY trace_id, project_id, stretch
HAVING NOT bool_or(is_root)
