WITH {{logs}}
SELECT line_id, file_name, CASE
    WHEN NOT is_object THEN 'malformed'
    WHEN NOT is_record THEN 'no_source'
    WHEN contract IS NULL THEN 'no_contract'
    WHEN duration_text IS NOT NULL AND finite_duration IS NULL THEN 'bad_duration'
    WHEN finite_duration < 0 THEN 'negative_duration'
END AS reason
FROM lines WHERE reason IS NOT NULL
