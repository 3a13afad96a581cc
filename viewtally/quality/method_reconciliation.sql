WITH {{logs}},
per_file AS (
    SELECT contract, category, coalesce(sum(finite_duration), 0) AS seconds,
           count(*) FILTER (isnan(duration)) > 0 AS voided
    FROM logs WHERE log_date IS NOT NULL AND contract IS NOT NULL AND category <> 'Error'
    GROUP BY contract, category, file_name
)
SELECT contract, category,
       CASE WHEN bool_or(voided) THEN 0 ELSE sum(seconds) END AS at_once,
       sum(CASE WHEN voided THEN 0 ELSE seconds END) AS by_file,
       count(*) FILTER (voided) AS nan_files
FROM per_file GROUP BY contract, category
HAVING abs(at_once - by_file) > 0.001
