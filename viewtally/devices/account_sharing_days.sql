WITH {{archive}},
used AS (
    SELECT *, count(DISTINCT device) OVER (PARTITION BY contract, log_date) AS devices_that_day
    FROM (SELECT contract, log_date, {{tidy_mac}} AS device FROM archive)
    WHERE contract IS NOT NULL AND device NOT IN ('', '000000000000')
)
SELECT contract, CAST(count(DISTINCT log_date) FILTER (devices_that_day >= 4) AS INT) AS crowded_days,
       max(devices_that_day) AS peak_devices, first(log_date ORDER BY devices_that_day DESC, log_date) AS peak_day,
       count(DISTINCT device) AS distinct_devices
FROM used GROUP BY contract HAVING max(devices_that_day) >= 4
