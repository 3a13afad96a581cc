WITH {{archive_profiles}}
SELECT coalesce(top, 'ALL') AS most_watched, coalesce(taste, 'ALL') AS customer_taste, count(*) AS contracts,
       count(*) / (SELECT count(*) FROM profiles) AS contract_share,
       sum(seconds) AS total_duration, median(seconds) AS median_duration
FROM (
    SELECT most_watched AS top, customer_taste AS taste, tv + movies + entertainment + kids + sport AS seconds
    FROM profiles
)
GROUP BY CUBE (top, taste)
HAVING count(*) > 0
