-- Roots whose parent is an outgoing request of a linked project.
WITH once AS (
    SELECT * FROM spans QUALIFY record_id = min(record_id) OVER (PARTITION BY trace_id, span_id)
), linked AS (
    SELECT once.*, link_group FROM once JOIN projects USING (project_id)
)
SELECT callee.trace_id, callee.span_id AS callee_span_id, caller.span_id AS caller_span_id,
       caller.project_id AS caller_project_id, callee.project_id AS callee_project_id,
       CASE WHEN isfinite(caller.duration_ms) AND isfinite(callee.duration_ms)
            THEN caller.duration_ms - callee.duration_ms END AS overhead_ms,
       (epoch_us(callee.started_at) - epoch_us(caller.started_at)) / 1000 AS start_offset_ms
FROM linked callee
JOIN linked caller ON caller.trace_id = callee.trace_id AND caller.span_id = callee.parent_span_id
WHERE callee.is_root AND caller.kind = 'http'
  AND caller.project_id <> callee.project_id AND caller.link_group = callee.link_group
