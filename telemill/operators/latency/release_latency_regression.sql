-- Each transaction's p95 against that of the release which appeared just before.
WITH calls AS (
    SELECT * FROM timings WHERE isfinite(duration_ms) AND duration_ms > 0 AND release_version IS NOT NULL
), releases AS (
    SELECT project_id, environment, release_version,
           lag(release_version) OVER (PARTITION BY project_id, environment ORDER BY min(recorded_at), release_version)
               AS previous_release
    FROM calls
    GROUP BY project_id, environment, release_version
), measured AS (
    SELECT project_id, environment, release_version, transaction_name, count(*) AS call_count,
           list(duration_ms ORDER BY duration_ms)[(95 * count(*) + 99) // 100] AS p95_ms
    FROM calls
    GROUP BY ALL
)
SELECT m.project_id, m.environment, m.release_version, m.transaction_name, r.previous_release,
       m.call_count, p.call_count AS previous_call_count,
       m.p95_ms, p.p95_ms AS previous_p95_ms, m.p95_ms / p.p95_ms AS p95_ratio
FROM measured m
JOIN releases r USING (project_id, environment, release_version)
JOIN measured p ON p.project_id = m.project_id AND p.environment = m.environment
    AND p.release_version = r.previous_release AND p.transaction_name = m.transaction_name
