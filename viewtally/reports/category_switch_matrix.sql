WITH {{archive}},
labelled AS (
    SELECT contract, log_date, {{top_label}} AS label
    FROM (SELECT contract, log_date, {{category_sums}} FROM archive WHERE contract IS NOT NULL GROUP BY ALL)
    WHERE greatest(tv, movies, entertainment, kids, sport) > 0
)
SELECT earlier.label AS from_category, later.label AS to_category, count(*) AS moves,
       count(DISTINCT earlier.contract) AS contracts,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.label) AS probability
FROM labelled AS earlier
ASOF JOIN labelled AS later ON earlier.contract = later.contract AND earlier.log_date < later.log_date
GROUP BY earlier.label, later.label
