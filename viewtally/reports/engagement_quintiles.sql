WITH {{archive}},
usage AS (
    SELECT contract, max(log_date) AS last_day, CAST(count(DISTINCT log_date) AS INT) AS active_days,
           {{total_duration}} AS total_duration
    FROM archive WHERE contract IS NOT NULL GROUP BY contract
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_duration) - 1) // count(*) OVER () AS INT) AS duration_score
FROM usage
