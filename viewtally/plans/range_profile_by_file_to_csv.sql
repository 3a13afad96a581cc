WITH {{logs}},
selected AS (SELECT * FROM logs WHERE {{in_default_range}})
{{profile_by_file}}
