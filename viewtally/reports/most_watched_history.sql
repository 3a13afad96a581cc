WITH {{archive}},
days AS (SELECT DISTINCT contract, log_date AS day FROM archive WHERE contract IS NOT NULL),
labelled AS (
    SELECT contract, day, {{top_label}} AS most_watched
    FROM (
        SELECT contract, day, {{category_sums}}
        FROM days JOIN archive USING (contract) WHERE log_date <= day GROUP BY ALL
    )
),
changes AS (
    SELECT * FROM labelled
    QUALIFY most_watched IS DISTINCT FROM lag(most_watched) OVER (PARTITION BY contract ORDER BY day)
)
SELECT contract, CAST(row_number() OVER in_order AS INT) AS version_no, most_watched,
       day AS valid_from, lead(day) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY contract ORDER BY day)
