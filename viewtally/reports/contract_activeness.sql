WITH {{archive}},
days AS (SELECT DISTINCT contract, log_date FROM archive WHERE contract IS NOT NULL),
streaks AS (
    SELECT contract, min(log_date) AS first_day, max(log_date) AS last_day, count(*) AS days
    FROM (SELECT *, log_date - (row_number() OVER (PARTITION BY contract ORDER BY log_date))::INT AS run FROM days)
    GROUP BY contract, run
)
SELECT contract, min(first_day) AS first_day, max(last_day) AS last_day, CAST(sum(days) AS INT) AS active_days,
       CAST(max(days) AS INT) AS longest_streak, first(first_day ORDER BY days DESC, first_day) AS streak_start,
       CAST(coalesce(max(pause), 0) AS INT) AS longest_pause
FROM (SELECT *, first_day - lag(last_day) OVER (PARTITION BY contract ORDER BY first_day) - 1 AS pause FROM streaks)
GROUP BY contract
