WITH {{archive_profiles}}
SELECT * EXCLUDE (most_watched, customer_taste) FROM profiles
