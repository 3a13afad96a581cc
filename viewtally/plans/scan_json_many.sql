WITH {{logs}}
SELECT {{record_columns}} FROM logs
