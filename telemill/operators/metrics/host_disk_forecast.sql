-- A straight line through each host's disk readings, with time counted from the last of them.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
), disks AS (
    SELECT *, (epoch_us(recorded_at) - max(epoch_us(recorded_at)) OVER (PARTITION BY project_id, host)) / 3600e6 AS x
    FROM readings
    WHERE metric_name = 'disk' AND reading BETWEEN 0 AND 1
)
SELECT project_id, host, count(*) AS reading_count, max(recorded_at) AS last_at,
       regr_intercept(reading, x) AS fitted_now,
       regr_intercept(reading, x) + 168 * regr_slope(reading, x) AS forecast_7d
FROM disks
GROUP BY ALL
HAVING min(x) <= -24
