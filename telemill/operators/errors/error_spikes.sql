-- Hourly error counts against the mean of the 24 hours before.
WITH hourly AS (
    SELECT project_id, environment, exception_class, time_bucket(INTERVAL 1 HOUR, occurred_at) AS hour,
           count(DISTINCT capture_id) AS event_count, count(DISTINCT install_id) AS install_count
    FROM error_captures
    GROUP BY ALL
), compared AS (
    SELECT h.*, coalesce(sum(b.event_count), 0) AS day_before
    FROM hourly h
    LEFT JOIN hourly b ON b.project_id = h.project_id AND b.environment = h.environment
        AND b.exception_class = h.exception_class AND b.hour >= h.hour - INTERVAL 24 HOURS AND b.hour < h.hour
    GROUP BY ALL
)
SELECT project_id, environment, exception_class, hour, event_count, day_before / 24 AS baseline,
       event_count >= 10 AND 8 * event_count > day_before AS is_spike, install_count
FROM compared
