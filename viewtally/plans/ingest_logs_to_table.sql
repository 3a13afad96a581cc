WITH {{logs}}
SELECT log_date, record_id, contract, mac, app_name, category, finite_duration AS duration
FROM logs WHERE log_date IS NOT NULL
