WITH {{archive}}
SELECT log_date, category, count(*) FILTER (delay <= 7) AS records,
       CAST(coalesce(sum(duration) FILTER (delay <= 7), 0) AS DOUBLE) AS total_duration,
       count(*) FILTER (delay > 7) AS too_late
FROM (SELECT *, CAST(received_at AS DATE) - log_date AS delay FROM archive)
GROUP BY log_date, category
