-- links: the distinct pairs of a real contract and a real device
links AS (
    SELECT DISTINCT contract, mac FROM archive WHERE contract NOT IN ('', '0') AND mac NOT IN ('', '000000000000')
)
