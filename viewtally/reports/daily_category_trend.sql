WITH {{archive}},
daily AS (
    SELECT log_date, category, {{total_duration}} AS total_duration, count(DISTINCT contract) AS contracts
    FROM archive GROUP BY log_date, category
)
SELECT *,
       total_duration / nullif((SELECT sum(total_duration) FROM daily WHERE log_date = today.log_date), 0) AS day_share,
       (SELECT sum(total_duration) / 7 FROM daily
        WHERE category = today.category AND log_date BETWEEN today.log_date - 6 AND today.log_date) AS avg_7d,
       total_duration - (SELECT total_duration FROM daily
                         WHERE category = today.category AND log_date = today.log_date - 7) AS week_change
FROM daily AS today
