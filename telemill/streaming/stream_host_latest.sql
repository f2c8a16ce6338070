-- Every host's latest and peak reading per metric.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
)
SELECT project_id, host, metric_name, max(recorded_at) AS latest_at,
       last(reading ORDER BY recorded_at, reading) AS latest_reading,
       count(*) AS reading_count, max(reading) AS peak_reading
FROM readings
GROUP BY ALL
