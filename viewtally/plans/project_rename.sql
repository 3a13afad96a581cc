WITH {{archive}}
SELECT contract, category, CAST(duration AS DOUBLE) AS total_duration FROM archive
