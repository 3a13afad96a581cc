-- households: each linked contract with the smallest contract, and the size, of all that it can reach
reachable(contract, other) AS (
    SELECT contract, contract FROM links
    UNION
    SELECT reachable.contract, onward.contract
    FROM reachable JOIN links ON links.contract = other JOIN links AS onward USING (mac)
),
households AS (
    SELECT reachable.contract, min(other) AS household,
           count(DISTINCT other) AS household_contracts, count(DISTINCT mac) AS household_devices
    FROM reachable JOIN links ON links.contract = other
    GROUP BY reachable.contract
)
