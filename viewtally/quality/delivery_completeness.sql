WITH {{archive}},
delays AS (
    SELECT log_date, CAST(received_at AS DATE) - log_date AS delay,
           row_number() OVER (PARTITION BY log_date ORDER BY received_at) AS place,
           count(*) OVER (PARTITION BY log_date) AS size
    FROM archive
)
SELECT log_date, count(*) AS records,
       count(*) FILTER (delay <= 1) / count(*) AS on_time_share,
       CAST(min(delay) FILTER (100 * place >= 99 * size) AS INT) AS days_to_99pct,
       CAST(max(delay) AS INT) AS days_to_last
FROM delays GROUP BY log_date
