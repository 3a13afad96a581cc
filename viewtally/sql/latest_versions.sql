-- latest: the last version of each delivered record, and every record without an id
latest AS (
    SELECT * FROM archive
    QUALIFY record_id IS NULL OR row_number() OVER (
        PARTITION BY record_id
        ORDER BY received_at DESC, duration DESC NULLS LAST, contract DESC NULLS LAST,
                 app_name DESC NULLS LAST, mac DESC NULLS LAST
    ) = 1
)
