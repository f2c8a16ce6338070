-- The finite readings of enabled environments that name a host.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
)
SELECT project_id, host, metric_name, date_trunc('second', recorded_at) AS recorded_at, reading
FROM readings JOIN projects USING (project_id)
WHERE list_contains(enabled_environments, environment)
