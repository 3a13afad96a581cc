WITH {{archive}},
{{calendar}},
daily AS (
    SELECT log_date, count(category) AS records FROM calendar LEFT JOIN archive USING (log_date) GROUP BY log_date
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN CAST(median(records) OVER week AS BIGINT) END AS baseline
    FROM daily WINDOW week AS (ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN records = 0 THEN 'missing'
    WHEN baseline IS NULL THEN 'unknown'
    WHEN 2 * records < baseline THEN 'low'
    WHEN 2 * records > 3 * baseline THEN 'high'
    ELSE 'normal'
END AS status
FROM compared
