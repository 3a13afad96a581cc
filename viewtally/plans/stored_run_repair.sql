SELECT contract, run_day, tv, movies, entertainment, kids, sport, total_devices, count(*) AS copies
FROM stored_profiles GROUP BY ALL
