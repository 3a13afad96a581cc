WITH {{logs}}
SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(log_date) AS first_day, max(log_date) AS last_day
FROM logs, json_each(json_extract(document, '$._source')) AS field
WHERE log_date IS NOT NULL
GROUP BY ALL
