WITH {{archive_profiles}}
SELECT * FROM profiles
