WITH {{archive}}
SELECT CASE grouping(month_start, category, app_name)
           WHEN 0 THEN 'app' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
       month_start, category, app_name, count(*) AS records, {{total_duration}} AS total_duration,
       count(DISTINCT contract) AS contracts, count(DISTINCT mac) AS devices
FROM (SELECT *, CAST(date_trunc('month', log_date) AS DATE) AS month_start FROM archive)
GROUP BY ROLLUP (month_start, category, app_name)
HAVING count(*) > 0
