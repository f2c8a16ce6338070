-- Each project's twenty transactions with the most total time.
WITH totals AS (
    SELECT project_id, transaction_name, count(*) AS call_count, sum(duration_ms) AS total_ms,
           list(duration_ms ORDER BY duration_ms) AS sorted_ms
    FROM timings
    WHERE isfinite(duration_ms)
    GROUP BY ALL
)
SELECT project_id,
       row_number() OVER (PARTITION BY project_id ORDER BY round(total_ms, 3) DESC, transaction_name)::INT AS rank,
       transaction_name, call_count, total_ms, sorted_ms[-1] AS max_ms,
       sorted_ms[(50 * call_count + 99) // 100] AS p50_ms,
       sorted_ms[(95 * call_count + 99) // 100] AS p95_ms,
       sorted_ms[(99 * call_count + 99) // 100] AS p99_ms
FROM totals
QUALIFY rank <= 20
