WITH {{archive}},
pairs AS (
    SELECT contract, mac, min(log_date) AS first_day FROM archive
    WHERE contract IS NOT NULL AND mac IS NOT NULL GROUP BY contract, mac
)
SELECT *, rank() OVER (PARTITION BY contract ORDER BY first_day) - 1 AS known_devices
FROM pairs QUALIFY known_devices > 0
