-- What each install flushes per minute.
WITH entries AS (
    SELECT *, CASE
               WHEN value_text IS NULL THEN 1
               WHEN regexp_full_match(value_text, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE)
           END AS value
    FROM metric_captures JOIN projects USING (project_id)
    WHERE list_contains(enabled_environments, environment)
)
SELECT project_id, install_id, date_trunc('minute', recorded_at) AS flush_minute,
       count(value) AS entry_count,
       count(*) - count(value) AS dropped_count,
       coalesce(sum(value), 0) AS value_sum,
       coalesce(list_sort(list(DISTINCT metric_name) FILTER (value IS NOT NULL)), []) AS metric_names
FROM entries
GROUP BY ALL
