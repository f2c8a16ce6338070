-- Calls between projects, with their errors and latency.
WITH once AS (
    SELECT * FROM spans QUALIFY record_id = min(record_id) OVER (PARTITION BY trace_id, span_id)
), calls AS (
    SELECT caller.project_id AS caller_project_id, callee.project_id AS callee_project_id,
           CASE WHEN isfinite(callee.duration_ms) THEN callee.duration_ms END AS ms,
           EXISTS (SELECT 1 FROM error_captures e
                   WHERE e.trace_id = callee.trace_id AND e.project_id = callee.project_id) AS failed
    FROM once callee
    JOIN once caller ON caller.trace_id = callee.trace_id AND caller.span_id = callee.parent_span_id
    WHERE callee.is_root AND caller.project_id <> callee.project_id
)
SELECT caller_project_id, callee_project_id, count(*) AS call_count, count(*) FILTER (failed) AS error_calls,
       avg(ms) AS mean_ms, list(ms ORDER BY ms NULLS LAST)[(95 * count(ms) + 99) // 100] AS p95_ms
FROM calls
GROUP BY ALL
