log_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
