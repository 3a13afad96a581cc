WITH {{archive}},
records AS (SELECT record_id, log_date, contract, mac, app_name, duration AS total_duration FROM archive)
SELECT DISTINCT * FROM records WHERE record_id IS NOT NULL
UNION ALL
SELECT * FROM records WHERE record_id IS NULL
