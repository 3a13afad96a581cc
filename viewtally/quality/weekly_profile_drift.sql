WITH {{archive}},
weeks AS (
    SELECT log_date + CAST(7 - (dayofweek(log_date) + 1) % 7 AS INTEGER) AS run_day, contract, {{measures}}
    FROM archive WHERE contract IS NOT NULL GROUP BY ALL
),
both_sides AS (
    SELECT run_day, tv, movies, entertainment, kids, sport, CAST(total_devices AS DOUBLE) AS total_devices FROM weeks
    UNION ALL SELECT NULL, tv, movies, entertainment, kids, sport, total_devices FROM stored_profiles
),
-- The baseline's values are those without a run_day.
cells AS (
    SELECT * FROM (UNPIVOT both_sides ON COLUMNS(* EXCLUDE (run_day)) INTO NAME measure VALUE amount)
    WHERE NOT isnan(amount)
),
edges AS (
    SELECT measure, list_distinct([amounts[(len(amounts) * k + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT measure, list(amount ORDER BY amount) AS amounts FROM cells WHERE run_day IS NULL GROUP BY measure)
),
binned AS (
    SELECT run_day, measure, len(edges) + 1 AS bins, len([edge FOR edge IN edges IF edge < amount]) AS bin
    FROM cells JOIN edges USING (measure)
),
shares AS (
    SELECT run_day, measure, bins, place, count(*) AS total,
           (count(*) FILTER (bin = place) + 0.5) / (count(*) + 0.5 * bins) AS share
    FROM (SELECT *, unnest(range(bins)) AS place FROM binned) GROUP BY run_day, measure, bins, place
)
SELECT week.run_day, measure, week.total AS contracts, CAST(week.bins AS INTEGER) AS bins,
       sum((week.share - base.share) * ln(week.share / base.share)) AS psi
FROM shares week JOIN shares base USING (measure, place)
WHERE week.run_day IS NOT NULL AND base.run_day IS NULL GROUP BY ALL
