WITH {{archive}}
SELECT log_date, mac, {{total_duration}} AS total_duration, count(*) AS records, max(duration) AS longest,
       count(DISTINCT contract) AS contracts
FROM archive WHERE mac IS NOT NULL AND duration > 0
GROUP BY log_date, mac HAVING sum(duration) > 86400
