-- Delays between an event and its arrival, per family and day.
WITH arrivals(family, happened_at, received_at) AS (
    SELECT 'error_captures', occurred_at, received_at FROM error_captures
    UNION ALL SELECT 'breadcrumbs', recorded_at, received_at FROM breadcrumbs
    UNION ALL SELECT 'timings', recorded_at, received_at FROM timings
    UNION ALL SELECT 'metric_captures', recorded_at, received_at FROM metric_captures
    UNION ALL SELECT 'host_readings', recorded_at, received_at FROM host_readings
    UNION ALL SELECT 'change_records', occurred_at, received_at FROM change_records
), delays AS (
    SELECT *, (epoch_us(received_at) - epoch_us(happened_at)) / 1e6 AS delay FROM arrivals
)
SELECT family, (happened_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 60) AS over_1m,
       count(*) FILTER (delay > 600) AS over_10m,
       count(*) FILTER (delay > 3600) AS over_1h,
       count(*) FILTER (delay > 86400) AS over_1d,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
