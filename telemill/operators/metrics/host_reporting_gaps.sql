-- Silences of more than five minutes, including those that last until the newest reading.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
), steps AS (
    SELECT project_id, host, recorded_at AS silent_from,
           lead(recorded_at) OVER (PARTITION BY project_id, host ORDER BY recorded_at) AS silent_until,
           max(recorded_at) OVER () AS newest
    FROM readings
)
SELECT project_id, host, silent_from, silent_until,
       (epoch_us(coalesce(silent_until, newest)) - epoch_us(silent_from)) / 1e6 AS gap_seconds
FROM steps
WHERE gap_seconds > 300
