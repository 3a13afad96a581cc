WITH {{archive}}
SELECT *, {{labels}}
FROM (
    SELECT contract, {{whole_sums}}, count(*) AS total_devices
    FROM archive WHERE contract IS NOT NULL GROUP BY contract
)
