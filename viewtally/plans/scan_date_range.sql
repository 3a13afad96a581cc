WITH {{logs}}
SELECT {{record_columns}} FROM logs WHERE log_date IS NOT NULL
