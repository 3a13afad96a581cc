WITH {{archive_profiles}}
SELECT * FROM profiles ORDER BY contract LIMIT 10
