-- the profiles of the records in "selected", totalled per file first
SELECT *, {{labels}}
FROM (
    SELECT contract, {{merged_measures}}
    FROM (SELECT contract, {{measures}} FROM selected WHERE contract IS NOT NULL GROUP BY contract, file_name)
    GROUP BY contract
)
