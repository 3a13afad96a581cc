WITH {{archive}}
SELECT contract, {{category_sums}} FROM archive GROUP BY contract
