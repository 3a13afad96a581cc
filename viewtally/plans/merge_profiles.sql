WITH {{archive}},
{{partial_profiles}}
SELECT *, {{labels}} FROM (SELECT contract, {{merged_measures}} FROM partials GROUP BY contract)
