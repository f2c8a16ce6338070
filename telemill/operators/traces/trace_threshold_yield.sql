-- The flows, span rows and traced errors that the export keeps at each candidate slow-trace threshold.
WITH traced AS (
    SELECT s.*, row_number() OVER (PARTITION BY trace_id, project_id, span_id ORDER BY record_id) = 1 AS is_first
    FROM spans s JOIN projects USING (project_id)
    WHERE isfinite(duration_ms) AND track_tracing AND list_contains(enabled_environments, environment)
), rooted AS (
    SELECT *, min(if(is_root AND is_first, record_id, NULL)) OVER (PARTITION BY trace_id, project_id) AS root_id
    FROM traced
), flows AS (
    SELECT project_id, count(*) AS span_rows,
           least(count(*) FILTER (is_first AND record_id <= root_id), 500) AS exported_rows,
           max(duration_ms) FILTER (record_id = root_id) AS root_ms,
           (SELECT count(DISTINCT capture_id) FROM error_captures e
            WHERE e.trace_id = s.trace_id AND e.project_id = s.project_id) AS errors,
           unnest([50, 100, 250, 500, 1000, 2500, 5000, 10000]) AS threshold_ms
    FROM rooted s
    WHERE root_id IS NOT NULL
    GROUP BY trace_id, project_id
)
SELECT project_id, threshold_ms, count(*) AS flow_count,
       count(*) FILTER (root_ms >= threshold_ms) AS flows_kept,
       sum(if(root_ms >= threshold_ms, exported_rows, 0))::BIGINT AS spans_kept,
       sum(if(root_ms >= threshold_ms, exported_rows, 0)) / sum(span_rows) AS span_share,
       sum(if(root_ms >= threshold_ms, errors, 0)) / nullif(sum(errors), 0) AS error_share
FROM flows
GROUP BY ALL
