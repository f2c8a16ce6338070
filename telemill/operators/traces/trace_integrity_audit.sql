-- Span rows with each kind of defect, per project.
WITH checked AS (
    SELECT s.*,
           (SELECT min(record_id) FROM spans o WHERE o.trace_id = s.trace_id AND o.span_id = s.span_id) AS first_id,
           EXISTS (SELECT 1 FROM spans o WHERE o.trace_id = s.trace_id AND o.span_id = s.parent_span_id) AS has_parent,
           (SELECT min(record_id) FROM spans o
            WHERE o.trace_id = s.trace_id AND o.project_id = s.project_id AND o.is_root) AS root_id
    FROM spans s
)
SELECT project_id, count(*) AS span_rows,
       count(*) FILTER (NOT regexp_full_match(trace_id, '[0-9a-f]{32}') OR trace_id = repeat('0', 32)) AS bad_trace_ids,
       count(*) FILTER (NOT regexp_full_match(span_id, '[0-9a-f]{16}') OR span_id = repeat('0', 16)) AS bad_span_ids,
       count(*) FILTER (first_id < record_id) AS repeats,
       count(*) FILTER (NOT is_root AND NOT has_parent) AS orphans,
       count(*) FILTER (kind NOT IN ('controller', 'service', 'database', 'redis', 'http', 'job', 'other'))
           AS unknown_kinds,
       count(*) FILTER (root_id IS NULL) AS unfinished,
       count(*) FILTER (root_id < record_id) AS after_finish
FROM checked
GROUP BY project_id
