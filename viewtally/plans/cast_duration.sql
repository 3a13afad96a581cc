WITH {{logs}}
SELECT line_id, finite_duration AS duration, coalesce(duration_text = 'NaN', false) AS voids_total FROM logs
