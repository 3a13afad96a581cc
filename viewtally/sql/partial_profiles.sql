-- partials: the measures of every stored row and of every archived month
partials AS (
    SELECT * RENAME (run_day AS period) FROM ({{filled_store}})
    UNION ALL BY NAME
    SELECT contract, CAST(date_trunc('month', log_date) AS DATE) AS period, {{measures}}
    FROM archive WHERE contract IS NOT NULL GROUP BY contract, period
)
