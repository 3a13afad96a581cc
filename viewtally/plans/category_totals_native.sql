WITH {{archive}}
SELECT contract, category, CAST(sum(duration) AS BIGINT) AS total_duration FROM archive GROUP BY contract, category
