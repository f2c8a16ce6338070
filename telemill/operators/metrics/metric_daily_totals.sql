-- Daily statistics of each business metric, with a running sum.
WITH entries AS (
    SELECT *, CASE
               WHEN value_text IS NULL THEN 1
               WHEN regexp_full_match(value_text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE)
           END AS value
    FROM metric_captures
), days AS (
    SELECT project_id, environment, metric_name, (recorded_at AT TIME ZONE 'UTC')::DATE AS day,
           count(*) AS entry_count, sum(value) AS value_sum, avg(value) AS value_mean,
           min(value) AS value_min, max(value) AS value_max
    FROM entries
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(value_sum) OVER (PARTITION BY project_id, environment, metric_name ORDER BY day) AS running_sum
FROM days
