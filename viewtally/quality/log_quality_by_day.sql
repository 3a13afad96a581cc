WITH {{logs}},
days AS (SELECT DATE '2022-04-01' + CAST(day AS INT) AS log_date FROM range(35) AS span(day))
SELECT log_date,
       strftime(log_date, '%Y%m%d.json') IN (SELECT file_name FROM log_lines) AS file_present,
       count(line_id) AS line_count,
       count(line_id) - count(DISTINCT line_text) AS repeated_lines,
       count(*) FILTER (NOT is_record) AS unreadable,
       count(*) FILTER (is_record AND contract IS NULL) AS no_contract,
       count(*) FILTER (is_record AND mac IS NULL) AS no_mac,
       count(*) FILTER (is_record AND category = 'Error') AS unmapped_app,
       count(*) FILTER (is_record AND finite_duration IS NULL) AS bad_duration,
       count(*) FILTER (is_record AND finite_duration < 0) AS negative_duration
FROM days LEFT JOIN lines USING (log_date)
GROUP BY log_date
