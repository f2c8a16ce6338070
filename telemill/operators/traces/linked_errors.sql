-- App and backend errors of one valid trace, within a group of linked projects.
WITH errors AS (
    SELECT DISTINCT capture_id, trace_id, project_id, exception_class, occurred_at, platform, link_group
    FROM error_captures JOIN projects USING (project_id)
    WHERE regexp_full_match(trace_id, '[0-9a-f]{32}') AND trace_id <> repeat('0', 32)
)
SELECT a.capture_id AS app_capture_id, b.capture_id AS backend_capture_id, trace_id,
       a.project_id AS app_project_id, b.project_id AS backend_project_id,
       a.exception_class AS app_class, b.exception_class AS backend_class,
       (epoch_us(a.occurred_at) - epoch_us(b.occurred_at)) / 1e6 AS gap_seconds
FROM errors a JOIN errors b USING (trace_id, link_group)
WHERE a.platform = 'app' AND b.platform = 'backend'
