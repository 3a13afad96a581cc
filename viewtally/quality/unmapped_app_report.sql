WITH {{archive}},
lost AS (
    SELECT app_name, count(*) AS records, count(DISTINCT contract) AS contracts, {{total_duration}} AS lost_duration,
           min(log_date) AS first_day, max(log_date) AS last_day
    FROM archive WHERE category = 'Error' GROUP BY app_name
)
SELECT lost.*, (
    SELECT app_name
    FROM (SELECT translate(trim(lost.app_name, ' '), {{to_upper_case}}) AS app_name)
    WHERE {{category}} <> 'Error'
) AS likely_code
FROM lost
