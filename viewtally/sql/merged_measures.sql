coalesce(sum(nullif(tv, 'NaN')), 0) AS tv,
coalesce(sum(nullif(movies, 'NaN')), 0) AS movies,
coalesce(sum(nullif(entertainment, 'NaN')), 0) AS entertainment,
coalesce(sum(nullif(kids, 'NaN')), 0) AS kids,
coalesce(sum(nullif(sport, 'NaN')), 0) AS sport,
CAST(coalesce(sum(total_devices), 0) AS BIGINT) AS total_devices
