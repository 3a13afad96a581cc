WITH {{archive}}
SELECT contract, category, count(*) AS records, CAST(sum(duration) AS DOUBLE) AS total_duration
FROM archive GROUP BY contract, category
