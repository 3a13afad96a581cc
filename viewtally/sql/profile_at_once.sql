-- the profiles of the records in "selected"
SELECT *, {{labels}}
FROM (SELECT contract, {{measures}} FROM selected WHERE contract IS NOT NULL GROUP BY contract)
