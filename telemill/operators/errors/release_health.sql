-- Active, failing and crashing installs per release and environment.
WITH activity AS (
    SELECT project_id, environment, release_version, install_id FROM timings
    UNION ALL BY NAME SELECT project_id, environment, release_version, install_id FROM metric_captures
    UNION ALL BY NAME SELECT project_id, environment, release_version, install_id, capture_id FROM error_captures
    UNION ALL BY NAME
    SELECT project_id, environment, release_version, install_id, file_path LIKE 'pending/%.txt' AS crashed
    FROM report_files
)
SELECT project_id, environment, release_version,
       count(DISTINCT install_id) AS active_installs,
       count(DISTINCT capture_id) AS error_events,
       count(DISTINCT install_id) FILTER (capture_id IS NOT NULL) AS error_installs,
       count(DISTINCT install_id) FILTER (crashed) AS crash_installs,
       1 - count(DISTINCT install_id) FILTER (crashed OR capture_id IS NOT NULL) / active_installs AS healthy_share
FROM activity
GROUP BY project_id, environment, release_version
