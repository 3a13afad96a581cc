WITH {{archive}}
SELECT *, {{top_label}} AS most_watched FROM (SELECT contract, {{category_sums}} FROM archive GROUP BY contract)
