CAST(coalesce(sum(duration), 0) AS DOUBLE)
