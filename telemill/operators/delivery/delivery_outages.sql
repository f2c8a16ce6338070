-- Runs of ten-minute slots in which most answered attempts were refused.
WITH answered AS (
    SELECT install_id, time_bucket(INTERVAL 10 MINUTES, attempted_at) AS slot,
           http_status IN (408, 429) OR http_status BETWEEN 500 AND 599 AS refused
    FROM delivery_attempts
    WHERE http_status <> 0
), bad AS (
    SELECT slot, epoch(slot) / 600 - row_number() OVER (ORDER BY slot) AS outage
    FROM answered
    GROUP BY slot
    HAVING count(*) >= 5 AND 2 * count(*) FILTER (refused) > count(*)
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTES AS ended_at,
       count(*) AS attempt_count, count(*) FILTER (refused) AS refused_count,
       count(DISTINCT install_id) FILTER (refused) AS installs_hit
FROM answered JOIN bad USING (slot)
GROUP BY outage
