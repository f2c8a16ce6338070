-- Units of work, which start at every clear, with the errors that followed their breadcrumbs.
WITH numbered AS (
    SELECT *, count(*) FILTER (is_clear) OVER (PARTITION BY install_id ORDER BY recorded_at, crumb_id) AS unit_no
    FROM (SELECT DISTINCT * FROM breadcrumbs)
), units AS (
    SELECT install_id, unit_no, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
           count(*) FILTER (NOT is_clear) AS crumb_count,
           count(*) FILTER (NOT is_clear AND severity IN ('warning', 'error')) AS problem_count
    FROM numbered
    GROUP BY ALL
), placed AS (
    SELECT capture_id, e.install_id, max(unit_no) AS unit_no
    FROM error_captures e JOIN units u ON u.install_id = e.install_id AND u.started_at <= e.occurred_at
    GROUP BY ALL
)
SELECT units.*, count(capture_id) AS error_count
FROM units LEFT JOIN placed USING (install_id, unit_no)
GROUP BY ALL
