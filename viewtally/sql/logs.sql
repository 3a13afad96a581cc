-- lines: every non-blank log line and what it holds; logs: the lines that are records
documents AS (
    SELECT *, {{file_day}} AS log_date, CASE WHEN json_valid(line_text) THEN line_text END AS document
    FROM log_lines
    WHERE trim(line_text, ' ' || chr(9)) <> ''
),
fields AS (
    SELECT *,
           coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           coalesce(json_type(document, '$._source') = 'OBJECT', false) AS is_record,
           json_extract_string(document, '$._id') AS record_id,
           json_extract_string(document, '$._source.Contract') AS contract,
           json_extract_string(document, '$._source.Mac') AS mac,
           json_extract_string(document, '$._source.AppName') AS app_name,
           trim(json_extract_string(document, '$._source.TotalDuration'), ' ') AS duration_text
    FROM documents
),
lines AS (
    SELECT *, {{category}} AS category,
           CASE WHEN regexp_full_match(duration_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(duration_text AS DOUBLE))
                THEN TRY_CAST(duration_text AS DOUBLE) END AS finite_duration,
           CASE WHEN duration_text = 'NaN' THEN CAST('NaN' AS DOUBLE) ELSE finite_duration END AS duration
    FROM fields
),
logs AS (SELECT * FROM lines WHERE is_record)
