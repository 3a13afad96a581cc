WITH {{archive}},
users AS (
    SELECT *, count(*) OVER (PARTITION BY app_name) AS audience
    FROM (SELECT DISTINCT contract, app_name FROM archive WHERE contract IS NOT NULL AND app_name IS NOT NULL)
)
SELECT a.app_name AS app_a, b.app_name AS app_b, a.audience AS audience_a, b.audience AS audience_b,
       count(*) AS shared_contracts, count(*) / (a.audience + b.audience - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT contract) FROM users) / (a.audience * b.audience) AS lift
FROM users AS a JOIN users AS b ON a.contract = b.contract AND a.app_name < b.app_name
GROUP BY a.app_name, b.app_name, a.audience, b.audience
