CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
     THEN CAST(try_strptime(file_name[:8], '%Y%m%d') AS DATE) END
