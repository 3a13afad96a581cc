WITH {{logs}},
selected AS (
    SELECT contract, category,
           CASE WHEN regexp_full_match(duration_text, '[+-]?[0-9]+')
                THEN TRY_CAST(duration_text AS BIGINT) END AS duration
    FROM logs WHERE file_name = '20220401.json' AND contract IS NOT NULL
)
SELECT *, {{labels}} FROM (SELECT contract, {{whole_sums}}, count(*) AS total_devices FROM selected GROUP BY contract)
