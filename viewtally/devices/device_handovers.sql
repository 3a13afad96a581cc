WITH {{archive}},
owners AS (
    SELECT mac, log_date, contract
    FROM archive WHERE contract NOT IN ('', '0') AND mac NOT IN ('', '000000000000')
    GROUP BY mac, log_date, contract
    QUALIFY row_number() OVER (PARTITION BY mac, log_date ORDER BY count(*) DESC, contract) = 1
),
departures AS (SELECT mac, contract, max(log_date) AS last_day FROM owners GROUP BY ALL)
SELECT owners.mac, log_date AS handover_day, departures.contract AS from_contract, owners.contract AS to_contract,
       CAST(log_date - last_day - 1 AS INT) AS idle_days
FROM departures ASOF JOIN owners ON departures.mac = owners.mac AND last_day < log_date
