-- The latest readings of each error's server within the five minutes before it.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
)
SELECT e.capture_id, e.server_name,
       last(reading ORDER BY recorded_at, reading) FILTER (metric_name = 'cpu') AS cpu,
       last(reading ORDER BY recorded_at, reading) FILTER (metric_name = 'memory') AS memory,
       last(reading ORDER BY recorded_at, reading) FILTER (metric_name = 'disk') AS disk
FROM error_captures e
LEFT JOIN readings r ON r.project_id = e.project_id AND r.host = e.server_name
    AND r.recorded_at BETWEEN e.occurred_at - INTERVAL 300 SECONDS AND e.occurred_at
WHERE e.server_name IS NOT NULL
GROUP BY ALL
