file_name, log_date, contract, mac, app_name, finite_duration AS duration
