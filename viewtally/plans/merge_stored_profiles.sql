SELECT *, {{labels}} FROM (SELECT contract, {{merged_measures}} FROM stored_profiles GROUP BY contract)
