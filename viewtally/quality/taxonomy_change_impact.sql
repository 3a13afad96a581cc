WITH {{archive}},
{{rules}}
SELECT category AS old_category, rule_category AS new_category, count(*) AS records,
       count(DISTINCT contract) AS contracts, {{total_duration}} AS total_duration
FROM ruled GROUP BY category, rule_category
