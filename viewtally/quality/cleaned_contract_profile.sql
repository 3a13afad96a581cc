WITH {{archive}},
{{latest_versions}},
tidied AS (
    SELECT {{tidy_contract}} AS contract, mac, translate(trim(app_name, ' '), {{to_upper_case}}) AS app_name,
           CASE WHEN duration BETWEEN 0 AND 86400 THEN duration END AS duration
    FROM latest
),
selected AS (SELECT *, {{category}} AS category FROM tidied WHERE contract NOT IN ('', '0'))
{{profile_at_once}}
