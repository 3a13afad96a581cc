WITH {{logs}}
SELECT file_name,
       CASE WHEN NOT is_object THEN 'malformed' WHEN NOT is_record THEN 'no_source'
            WHEN contract IS NULL THEN 'no_contract' ELSE 'accepted' END AS outcome,
       count(*) AS line_count, coalesce(sum(finite_duration), 0) AS total_duration
FROM lines GROUP BY ALL
