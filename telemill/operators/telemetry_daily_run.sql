-- Every input row, counted under the first reason that keeps it from its family's job.
WITH inputs(family, project_id, happened_at, environment, copy_no) AS (
    SELECT 'error_captures', project_id, occurred_at, environment, row_number() OVER (PARTITION BY capture_id)
    FROM error_captures
    UNION ALL SELECT 'breadcrumbs', project_id, recorded_at, NULL, row_number() OVER (PARTITION BY crumb_id)
    FROM breadcrumbs
    UNION ALL SELECT 'timings', project_id, recorded_at, environment, 1 FROM timings
    UNION ALL SELECT 'metric_captures', project_id, recorded_at, environment, 1 FROM metric_captures
    UNION ALL SELECT 'host_readings', project_id, recorded_at, environment, 1 FROM host_readings
    UNION ALL SELECT 'spans', project_id, started_at, environment, 1 FROM spans
    UNION ALL SELECT 'change_records', project_id, occurred_at, environment, 1 FROM change_records
), judged AS (
    SELECT *, CASE
               WHEN copy_no > 1 THEN 'repeated'
               WHEN project_name IS NULL THEN 'unknown_project'
               WHEN family <> 'breadcrumbs' AND NOT list_contains(enabled_environments, environment) THEN 'disabled'
               WHEN family = 'timings' AND NOT track_performance
                    OR family = 'spans' AND NOT track_tracing
                    OR family = 'breadcrumbs' AND (strict_privacy OR NOT track_breadcrumbs) THEN 'switched_off'
               ELSE 'accepted'
           END AS verdict
    FROM inputs LEFT JOIN projects USING (project_id)
)
SELECT family, project_id, (happened_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows_in,
       count(*) FILTER (verdict = 'repeated') AS repeated,
       count(*) FILTER (verdict = 'unknown_project') AS unknown_project,
       count(*) FILTER (verdict = 'disabled') AS disabled,
       count(*) FILTER (verdict = 'switched_off') AS switched_off,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM judged
GROUP BY ALL
