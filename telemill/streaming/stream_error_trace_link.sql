-- Errors with every root of their flow that arrived within ten minutes of them.
SELECT capture_id, record_id, e.trace_id, span_name AS root_name, duration_ms AS root_duration_ms
FROM (SELECT DISTINCT capture_id, trace_id, project_id, received_at FROM error_captures) e
LEFT JOIN spans s ON s.is_root AND s.trace_id = e.trace_id AND s.project_id = e.project_id
    AND abs(epoch_us(s.received_at) - epoch_us(e.received_at)) <= 600e6
WHERE e.trace_id IS NOT NULL
