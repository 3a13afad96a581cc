WITH {{archive}},
totals AS (
    SELECT CAST(date_trunc('month', log_date) AS DATE) AS month_start, category, contract,
           {{total_duration}} AS total_duration
    FROM archive WHERE contract IS NOT NULL AND category <> 'Error'
    GROUP BY ALL HAVING sum(duration) > 0
)
SELECT month_start, category,
       CAST(row_number() OVER (PARTITION BY month_start, category ORDER BY total_duration DESC, contract) AS INT)
           AS place,
       contract, total_duration,
       total_duration / sum(total_duration) OVER (PARTITION BY month_start, category) AS category_share
FROM totals QUALIFY place <= 100
