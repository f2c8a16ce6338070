-- Each install's activity, split wherever it pauses for more than 30 minutes.
WITH activity(project_id, install_id, active_at, release_version, origin) AS (
    SELECT project_id, install_id, recorded_at, release_version, 'other' FROM timings
    UNION ALL SELECT project_id, install_id, recorded_at, release_version, 'other' FROM metric_captures
    UNION ALL SELECT project_id, install_id, started_at, release_version, 'other' FROM spans
    UNION ALL SELECT DISTINCT ON (crumb_id) project_id, install_id, recorded_at, NULL, 'other' FROM breadcrumbs
    UNION ALL SELECT DISTINCT ON (capture_id) project_id, install_id, occurred_at, release_version, 'error'
    FROM error_captures
    UNION ALL SELECT project_id, install_id, min(written_at), NULL, 'crash'
    FROM report_files
    WHERE file_path LIKE 'pending/%.txt' AND written_at IS NOT NULL
    GROUP BY project_id, install_id, file_path
), paused AS (
    SELECT *, epoch_us(active_at)
              - lag(epoch_us(active_at)) OVER (PARTITION BY project_id, install_id ORDER BY active_at) AS pause
    FROM activity
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
              OVER (PARTITION BY project_id, install_id ORDER BY active_at) AS session_no
    FROM paused
)
SELECT project_id, install_id, min(active_at) AS started_at, max(active_at) AS ended_at,
       last(release_version ORDER BY active_at, release_version) FILTER (release_version IS NOT NULL)
           AS release_version,
       count(*) AS activity_count,
       count(*) FILTER (origin = 'error') AS error_count,
       count(*) FILTER (origin = 'crash') AS crash_count
FROM numbered
GROUP BY project_id, install_id, session_no
