-- Readings per host, metric and hour.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
)
SELECT project_id, host, metric_name, time_bucket(INTERVAL 1 HOUR, recorded_at) AS hour,
       count(*) AS reading_count, avg(reading) AS reading_mean,
       min(reading) AS reading_min, max(reading) AS reading_max,
       max(recorded_at) AS latest_at, last(reading ORDER BY recorded_at, reading) AS latest_reading
FROM readings
GROUP BY ALL
