WITH RECURSIVE {{archive}},
{{links}},
{{households}}
SELECT *, {{labels}}
FROM (
    SELECT household, household_contracts, household_devices, {{category_sums}}
    FROM households JOIN archive USING (contract)
    GROUP BY household, household_contracts, household_devices
)
