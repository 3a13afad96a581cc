WITH {{archive}},
stepped AS (
    SELECT *, log_date - lag(log_date) OVER (PARTITION BY contract ORDER BY log_date) AS step
    FROM archive WHERE contract IS NOT NULL
)
SELECT contract, min(log_date) AS first_day, max(log_date) AS last_day, count(*) AS records,
       {{total_duration}} AS total_duration
FROM (SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY contract ORDER BY log_date) AS spell FROM stepped)
GROUP BY contract, spell
