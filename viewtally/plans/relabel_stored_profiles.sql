SELECT contract, run_day, {{labels}} FROM stored_profiles
