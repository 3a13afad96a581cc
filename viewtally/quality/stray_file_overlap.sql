WITH {{logs}}
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_known) AS known_lines,
       count(*) FILTER (NOT is_known) AS new_lines
FROM (
    SELECT file_name, line_text IN (SELECT line_text FROM lines WHERE log_date IS NOT NULL) AS is_known
    FROM lines WHERE log_date IS NULL
)
GROUP BY file_name
