WITH {{archive}},
{{calendar}},
days AS (SELECT DISTINCT contract, log_date AS day FROM archive)
SELECT log_date,
       count(DISTINCT contract) FILTER (day = log_date) AS active_1d,
       count(DISTINCT contract) FILTER (day > log_date - 7) AS active_7d,
       count(DISTINCT contract) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar LEFT JOIN days ON day BETWEEN log_date - 27 AND log_date
GROUP BY log_date
