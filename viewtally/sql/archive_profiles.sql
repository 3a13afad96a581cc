{{archive}},
-- profiles: one labelled row per contract of the archive
profiles AS (
    SELECT *, {{labels}}
    FROM (SELECT contract, {{measures}} FROM archive WHERE contract IS NOT NULL GROUP BY contract)
)
