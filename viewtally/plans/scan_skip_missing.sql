WITH {{logs}},
days AS (SELECT DISTINCT {{file_day}} AS day FROM log_lines),
asked AS (
    SELECT strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)), '%Y%m%d.json') AS file_name FROM days
)
SELECT file_name, file_name IN (SELECT file_name FROM log_lines) AS found, count(line_id) AS input_rows
FROM asked LEFT JOIN lines USING (file_name)
GROUP BY file_name
