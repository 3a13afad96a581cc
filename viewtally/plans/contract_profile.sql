WITH {{logs}},
selected AS (SELECT * FROM logs WHERE log_date IS NOT NULL)
{{profile_at_once}}
