WITH {{archive}}
SELECT *, {{labels}}
FROM (
    SELECT mac, {{category_sums}}, count(*) AS records, count(DISTINCT contract) AS contracts
    FROM (SELECT * REPLACE ({{tidy_mac}} AS mac) FROM archive)
    WHERE mac <> '' GROUP BY mac
)
