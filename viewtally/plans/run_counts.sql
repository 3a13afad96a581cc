WITH {{logs}},
files AS (
    SELECT count(*) AS present FROM range(1, 31) AS april(day)
    WHERE printf('202204%02d.json', day) IN (SELECT file_name FROM log_lines)
)
SELECT (SELECT present FROM files) AS files_read, (SELECT 30 - present FROM files) AS files_missing,
       count(*) AS input_rows, count(DISTINCT contract) FILTER (is_record) AS contracts
FROM lines WHERE {{in_default_range}}
