-- Each error with the root of its flow and the size of its trace.
WITH roots AS (
    SELECT * FROM spans WHERE is_root QUALIFY record_id = min(record_id) OVER (PARTITION BY trace_id, project_id)
)
SELECT capture_id,
       CASE
           WHEN e.trace_id IS NULL THEN 'no_trace'
           WHEN r.record_id IS NULL THEN 'unmatched'
           WHEN isfinite(r.duration_ms) AND r.duration_ms >= 1000 THEN 'slow'
           ELSE 'fast'
       END AS link,
       r.span_id AS root_span_id, r.span_name AS root_name, r.duration_ms AS root_duration_ms,
       (SELECT count(DISTINCT span_id) FROM spans s WHERE s.trace_id = e.trace_id) AS span_count,
       (SELECT count(DISTINCT project_id) FROM spans s WHERE s.trace_id = e.trace_id) AS project_count
FROM (SELECT DISTINCT capture_id, trace_id, project_id FROM error_captures) e
LEFT JOIN roots r ON r.trace_id = e.trace_id AND r.project_id = e.project_id
