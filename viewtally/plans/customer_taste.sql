WITH {{archive}}
SELECT *, {{taste_label}} AS customer_taste FROM (SELECT contract, {{category_sums}} FROM archive GROUP BY contract)
