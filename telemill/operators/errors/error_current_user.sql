-- Each error's user: the one passed with it, or else that of its install's latest switch.
WITH matched AS (
    SELECT capture_id, explicit_user IS NOT NULL AS is_explicit,
           CASE WHEN explicit_user IS NULL THEN new_user ELSE explicit_user END AS person
    FROM error_captures e
    LEFT JOIN user_switches s ON s.install_id = e.install_id AND s.switched_at <= e.occurred_at
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY switched_at DESC, switch_id DESC) = 1
)
SELECT capture_id, person.id AS user_id, person.email AS user_email, person.username AS username,
       CASE
           WHEN coalesce(person.id, person.email, person.username) IS NULL THEN 'none'
           WHEN is_explicit THEN 'explicit'
           ELSE 'current'
       END AS origin
FROM matched
