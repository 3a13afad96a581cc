WITH {{archive}},
aged AS (SELECT contract, log_date, (SELECT max(log_date) FROM archive) - log_date AS age FROM archive),
known AS (SELECT contract FROM archive WHERE contract IS NOT NULL UNION SELECT contract FROM stored_profiles)
SELECT contract,
       CASE WHEN count(age) = 0 THEN 'dormant'
            WHEN count(*) FILTER (age < 28) = 0 THEN 'lapsed'
            WHEN count(*) FILTER (age >= 28 AND age < 56) > 0 THEN 'steady'
            WHEN max(age) >= 56 OR contract IN (SELECT contract FROM stored_profiles) THEN 'returned'
            ELSE 'new' END AS stage,
       max(log_date) AS last_day, CAST(min(age) AS INT) AS idle_days
FROM known LEFT JOIN aged USING (contract)
GROUP BY contract
