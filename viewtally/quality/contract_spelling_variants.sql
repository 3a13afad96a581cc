WITH {{archive}},
spellings AS (
    SELECT contract, count(*) AS records, {{total_duration}} AS total_duration
    FROM archive WHERE contract IS NOT NULL GROUP BY contract
)
SELECT contract, first(contract) OVER (PARTITION BY {{tidy_contract}} ORDER BY records DESC, contract) AS main_contract,
       records, total_duration
FROM spellings QUALIFY contract <> main_contract
