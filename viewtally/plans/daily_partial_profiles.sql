WITH {{archive}}
SELECT *, {{labels}}
FROM (SELECT log_date, contract, {{measures}} FROM archive WHERE contract IS NOT NULL GROUP BY log_date, contract)
