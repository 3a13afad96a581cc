WITH {{archive}},
sundays AS (SELECT DATE '2022-01-30' + CAST(7 * week AS INT) AS as_of FROM range(9) AS weeks(week))
SELECT *, {{labels}}
FROM (
    SELECT as_of, contract, {{measures}}
    FROM sundays JOIN archive ON log_date BETWEEN as_of - 27 AND as_of
    WHERE contract IS NOT NULL GROUP BY as_of, contract
)
