WITH {{archive}},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY mac, contract) AS own_records,
           count(DISTINCT contract) OVER (PARTITION BY mac, log_date) AS contracts_that_day
    FROM archive WHERE contract IS NOT NULL AND mac IS NOT NULL
)
SELECT mac, count(DISTINCT contract) AS contracts, count(*) AS records,
       first(contract ORDER BY own_records DESC, contract) AS main_contract,
       first(contract ORDER BY log_date DESC, contract) AS latest_contract,
       CAST(count(DISTINCT log_date) FILTER (contracts_that_day > 1) AS INT) AS overlap_days
FROM counted GROUP BY mac HAVING count(DISTINCT contract) > 1
