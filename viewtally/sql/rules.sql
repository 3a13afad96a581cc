-- ruled: the archive with the category of each record's first usable rule
first_rules AS (
    SELECT app_name, category FROM category_rules
    WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY rule_id) = 1
),
ruled AS (
    SELECT archive.*, coalesce(first_rules.category, 'Error') AS rule_category
    FROM archive LEFT JOIN first_rules USING (app_name)
)
