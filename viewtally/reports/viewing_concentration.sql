WITH {{archive}},
totals AS (
    SELECT category, sum(duration) AS seconds FROM archive WHERE contract IS NOT NULL AND category <> 'Error'
    GROUP BY category, contract HAVING sum(duration) > 0
),
ranked AS (
    SELECT *, count(*) OVER whole AS n, sum(seconds) OVER whole AS total,
           row_number() OVER largest_first AS place, sum(seconds) OVER largest_first - seconds AS ahead
    FROM totals
    WINDOW whole AS (PARTITION BY category),
           largest_first AS (PARTITION BY category ORDER BY seconds DESC ROWS UNBOUNDED PRECEDING)
)
SELECT category, count(*) AS contracts,
       sum((2 * (n + 1 - place) - n - 1) * seconds) / max(n * total) AS gini,
       sum(seconds) FILTER (place <= (n + 99) // 100) / max(total) AS top_1pct_share,
       count(*) FILTER (5 * ahead < 4 * total) AS contracts_for_80pct
FROM ranked GROUP BY category
