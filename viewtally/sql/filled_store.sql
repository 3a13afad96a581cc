SELECT contract, run_day,
       coalesce(nullif(tv, 'NaN'), 0) AS tv,
       coalesce(nullif(movies, 'NaN'), 0) AS movies,
       coalesce(nullif(entertainment, 'NaN'), 0) AS entertainment,
       coalesce(nullif(kids, 'NaN'), 0) AS kids,
       coalesce(nullif(sport, 'NaN'), 0) AS sport,
       coalesce(total_devices, 0) AS total_devices
FROM stored_profiles
