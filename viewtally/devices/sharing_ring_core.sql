WITH RECURSIVE {{archive}},
{{links}},
-- each pass drops the links at a contract or device that has no other, until the count stands still
peeled(contract, mac, size_before, size) AS (
    SELECT contract, mac, CAST(-1 AS BIGINT), count(*) OVER () FROM links
    UNION ALL
    SELECT contract, mac, size, count(*) OVER ()
    FROM (
        SELECT * FROM peeled WHERE size <> size_before
        QUALIFY count(*) OVER (PARTITION BY contract) > 1 AND count(*) OVER (PARTITION BY mac) > 1
    )
)
SELECT contract, count(*) AS core_devices, (SELECT count(*) FROM links WHERE contract = peeled.contract) AS all_devices
FROM peeled WHERE size = size_before GROUP BY contract
