WITH {{archive}},
marked AS (
    SELECT *, coalesce(contract, '') IN ('', '0') AS is_orphan,
           nullif(nullif({{tidy_mac}}, ''), '000000000000') AS device
    FROM archive
),
owned_days AS (
    SELECT device, log_date, count(DISTINCT contract) AS owners, min(contract) AS owner
    FROM marked WHERE NOT is_orphan AND device IS NOT NULL GROUP BY ALL
)
SELECT record_id, o.log_date, o.contract AS logged_contract, mac, app_name, duration, e.log_date AS evidence_day,
       CASE WHEN o.device IS NULL THEN 'no_device' WHEN owners IS NULL THEN 'unseen'
            WHEN owners > 1 THEN 'ambiguous' ELSE 'recovered' END AS status,
       CASE WHEN owners = 1 THEN owner END AS contract
FROM (SELECT * FROM marked WHERE is_orphan) o
ASOF LEFT JOIN owned_days e ON o.device = e.device AND o.log_date >= e.log_date
