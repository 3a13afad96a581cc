WITH {{archive}},
arrivals AS (
    SELECT dimension, name, min(date_trunc('month', received_at)) AS month
    FROM (UNPIVOT archive ON contract, mac, app_name INTO NAME dimension VALUE name) GROUP BY ALL
),
keys AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY month, name) AS key FROM arrivals)
SELECT log_date, coalesce(c.key, 0) AS contract_key, coalesce(d.key, 0) AS device_key, coalesce(a.key, 0) AS app_key,
       contract, mac, app_name, category, count(*) AS records, {{total_duration}} AS total_duration
FROM archive
LEFT JOIN keys c ON c.dimension = 'contract' AND c.name = contract
LEFT JOIN keys d ON d.dimension = 'mac' AND d.name = mac
LEFT JOIN keys a ON a.dimension = 'app_name' AND a.name = app_name
GROUP BY ALL
