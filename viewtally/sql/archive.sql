-- archive: one flat row per archived record, with its category
archive AS (
    SELECT *, {{category}} AS category
    FROM (
        SELECT _id AS record_id, log_date, received_at, _source.Contract AS contract, _source.Mac AS mac,
               _source.AppName AS app_name, _source.TotalDuration AS duration
        FROM viewing_log
    )
)
