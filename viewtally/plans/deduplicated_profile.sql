WITH {{archive}},
{{latest_versions}},
selected AS (SELECT * FROM latest)
{{profile_at_once}}
