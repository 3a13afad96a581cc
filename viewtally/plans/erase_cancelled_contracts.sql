WITH {{logs}},
stores AS (
    SELECT 'viewing_log' AS store, CAST(log_date AS VARCHAR) AS slice, _source.Contract AS contract, false AS unreadable
    FROM viewing_log
    UNION ALL SELECT 'stored_profiles', CAST(run_day AS VARCHAR), contract, false FROM stored_profiles
    UNION ALL SELECT 'log_lines', log_lines.file_name, CASE WHEN is_record THEN contract END, is_object IS false
    FROM log_lines LEFT JOIN lines USING (line_id)
),
marked AS (
    SELECT *, translate(trim(contract, ' ' || chr(9)), {{to_upper_case}}) AS subject FROM stores
),
judged AS (
    SELECT *, coalesce(subject IN (
        SELECT translate(trim(contract, ' ' || chr(9)), {{to_upper_case}}) FROM contract_outcomes WHERE cancelled = 1
    ), false) AS erase
    FROM marked
)
SELECT store, slice, count(*) FILTER (erase) AS rows_erased, count(DISTINCT subject) FILTER (erase) AS contracts_erased,
       count(*) FILTER (NOT erase) AS rows_kept, count(*) FILTER (unreadable) AS rows_unreadable
FROM judged GROUP BY store, slice
