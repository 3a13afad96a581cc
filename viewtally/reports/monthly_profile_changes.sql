WITH {{archive}},
monthly AS (
    SELECT contract, month_start, {{top_label}} AS label, tv + movies + entertainment + kids + sport AS seconds
    FROM (
        SELECT contract, date_trunc('month', log_date) AS month_start, {{category_sums}}
        FROM archive WHERE contract IS NOT NULL GROUP BY contract, month_start
    )
)
SELECT contract, earlier.label AS old_label, later.label AS new_label,
       earlier.seconds AS old_duration, later.seconds AS new_duration,
       CASE WHEN earlier.label IS NULL THEN 'new' WHEN later.label IS NULL THEN 'gone'
            WHEN earlier.label <> later.label THEN 'switched' ELSE 'same' END AS change_type
FROM (SELECT * FROM monthly WHERE month_start = DATE '2022-02-01') AS earlier
FULL JOIN (SELECT * FROM monthly WHERE month_start = DATE '2022-03-01') AS later USING (contract)
