WITH RECURSIVE {{archive}},
users AS (
    SELECT DISTINCT contract, app_name FROM archive WHERE contract IS NOT NULL AND app_name IS NOT NULL AND duration > 0
),
population AS (SELECT count(DISTINCT contract) AS n, greatest(10, (n + 49) // 50) AS needed FROM users),
-- every frequent set of apps with each contract that holds it, grown one app at a time
holders AS (
    (SELECT [app_name] AS apps, contract FROM users
     QUALIFY count(*) OVER (PARTITION BY app_name) >= (SELECT needed FROM population))
    UNION ALL
    (SELECT list_append(apps, app_name), contract FROM holders JOIN users USING (contract) WHERE app_name > apps[-1]
     QUALIFY count(*) OVER (PARTITION BY apps, app_name) >= (SELECT needed FROM population))
),
itemsets AS (SELECT apps, count(*) AS contracts FROM holders GROUP BY apps),
rules AS (SELECT *, unnest(apps) AS then_app FROM itemsets)
SELECT array_to_string(premise.apps, ',') AS if_apps, then_app, rules.contracts,
       rules.contracts / premise.contracts AS confidence,
       rules.contracts / premise.contracts / (single.contracts / (SELECT n FROM population)) AS lift
FROM rules
JOIN itemsets AS premise ON premise.apps = list_filter(rules.apps, lambda app: app <> then_app)
JOIN itemsets AS single ON single.apps = [then_app]
WHERE 5 * rules.contracts >= 3 * premise.contracts
