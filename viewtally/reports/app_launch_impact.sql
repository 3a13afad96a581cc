WITH {{archive}},
credible AS (SELECT * FROM archive WHERE duration BETWEEN 1 AND 86400 AND contract NOT IN ('', '0')),
dated AS (
    SELECT *, app_name IS NOT DISTINCT FROM 'SHORTS' AS is_app,
           log_date - (SELECT min(log_date) FROM credible WHERE app_name = 'SHORTS') AS day
    FROM credible
),
viewing AS (
    SELECT contract, CAST(count(DISTINCT day) FILTER (day < 0) AS INT) AS active_days,
           CAST(sum(if(is_app, duration, 0)) AS BIGINT) AS app_seconds,
           CAST(sum(if(NOT is_app AND day < 0, duration, 0)) AS BIGINT) AS other_before,
           CAST(sum(if(NOT is_app AND day >= 0, duration, 0)) AS BIGINT) AS other_after
    FROM dated WHERE day BETWEEN -28 AND 27 GROUP BY contract HAVING min(day) < 0 AND max(day) >= 0
)
SELECT a.*, c.contract AS control, c.other_before AS control_before, c.other_after AS control_after,
       (a.other_after - a.other_before) - (c.other_after - c.other_before) AS effect
FROM viewing a LEFT JOIN viewing c ON c.app_seconds = 0 AND c.active_days = a.active_days
WHERE a.app_seconds > 0
QUALIFY row_number() OVER (PARTITION BY a.contract ORDER BY abs(c.other_before - a.other_before), c.contract) = 1
