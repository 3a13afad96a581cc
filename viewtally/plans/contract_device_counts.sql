WITH {{archive}}
SELECT contract, count(*) AS records, count(mac) AS total_devices, count(DISTINCT mac) AS distinct_devices
FROM archive GROUP BY contract
