WITH {{archive}},
{{rules}},
cells AS (
    SELECT contract, unnest((SELECT list(DISTINCT rule_category) FROM ruled)) AS rule_category
    FROM (SELECT DISTINCT contract FROM archive WHERE contract IS NOT NULL)
)
SELECT contract, rule_category AS category, {{total_duration}} AS total_duration
FROM cells LEFT JOIN ruled USING (contract, rule_category)
GROUP BY contract, rule_category
