WITH {{archive}}
SELECT contract, count(mac) AS total_devices FROM archive GROUP BY contract
