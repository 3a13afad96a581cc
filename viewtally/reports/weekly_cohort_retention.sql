WITH {{archive}},
weeks AS (SELECT DISTINCT contract, CAST(date_trunc('week', log_date) AS DATE) AS week FROM archive),
members AS (SELECT contract, min(week) AS cohort_week FROM weeks WHERE contract IS NOT NULL GROUP BY contract),
followed AS (
    SELECT *, CAST(unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7)) AS INT) AS week_no
    FROM members
)
SELECT cohort_week, week_no, count(*) AS cohort_size, count(week) AS active_contracts,
       count(week) / count(*) AS retention
FROM followed LEFT JOIN weeks ON weeks.contract = followed.contract AND week = cohort_week + 7 * week_no
GROUP BY cohort_week, week_no
