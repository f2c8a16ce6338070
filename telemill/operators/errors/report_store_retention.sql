-- Per install: reports past seven days, reports beyond the newest twenty, and those that stay.
WITH reports AS (
    SELECT *, occurred_at < max(occurred_at) OVER () - INTERVAL 168 HOURS AS too_old,
           row_number() OVER (PARTITION BY install_id ORDER BY occurred_at DESC, capture_id DESC) AS newest
    FROM (SELECT DISTINCT capture_id, install_id, occurred_at FROM error_captures)
)
SELECT install_id,
       count(*) FILTER (too_old) AS expired,
       count(*) FILTER (NOT too_old AND newest > 20) AS over_cap,
       coalesce(list(capture_id ORDER BY newest DESC) FILTER (NOT too_old AND newest <= 20), []) AS kept_ids
FROM reports
GROUP BY install_id
