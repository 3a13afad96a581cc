WITH {{archive}}
SELECT contract, count(*) AS total_devices FROM archive GROUP BY contract
