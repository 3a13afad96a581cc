WITH {{requests}}
SELECT request_id, status,
       CASE WHEN refusal IS NULL THEN coalesce(found, 0) END AS files_found,
       CASE WHEN refusal IS NULL THEN coalesce(missing, 0) END AS files_missing,
       CASE WHEN refusal IS NULL THEN CAST(coalesce(size, 0) AS BIGINT) END AS line_count
FROM checked
