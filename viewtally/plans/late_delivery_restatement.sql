WITH {{archive}},
timed AS (SELECT *, CAST(received_at AS DATE) - log_date > 1 AS is_late FROM archive WHERE contract IS NOT NULL),
published AS (
    SELECT log_date, contract, tv + movies + entertainment + kids + sport AS old_duration, {{top_label}} AS old_label
    FROM (SELECT log_date, contract, {{category_sums}} FROM timed WHERE NOT is_late GROUP BY log_date, contract)
),
corrected AS (
    SELECT log_date, contract, late_records,
           tv + movies + entertainment + kids + sport AS new_duration, {{top_label}} AS new_label
    FROM (
        SELECT log_date, contract, count(*) FILTER (is_late) AS late_records, {{category_sums}}
        FROM timed GROUP BY log_date, contract
    )
)
SELECT log_date, contract, late_records, old_duration, new_duration, old_label, new_label
FROM corrected LEFT JOIN published USING (log_date, contract)
WHERE late_records > 0
