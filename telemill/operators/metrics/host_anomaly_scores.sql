-- Each hour's greatest distance from its series' median, in median absolute deviations.
WITH readings AS (
    SELECT *, coalesce(hostname, server_name) AS host
    FROM host_readings
    WHERE coalesce(hostname, server_name) <> '' AND isfinite(reading)
), levelled AS (
    SELECT *, median(reading) OVER series AS level, count(*) OVER series AS series_count
    FROM readings
    WINDOW series AS (PARTITION BY project_id, host, metric_name)
), scaled AS (
    SELECT *, median(abs(reading - level)) OVER (PARTITION BY project_id, host, metric_name) AS spread
    FROM levelled
)
SELECT project_id, host, metric_name, time_bucket(INTERVAL 1 HOUR, recorded_at) AS hour,
       count(*) AS reading_count, level, spread, max(abs(reading - level) / spread) AS score
FROM scaled
WHERE series_count >= 30 AND spread > 0
GROUP BY ALL
