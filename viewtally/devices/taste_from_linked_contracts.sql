WITH RECURSIVE {{archive_profiles}},
{{links}},
tasteless AS (SELECT DISTINCT contract FROM links JOIN profiles USING (contract) WHERE customer_taste = 'Error'),
steps AS (
    SELECT DISTINCT other.contract AS origin, links.contract
    FROM tasteless JOIN links USING (contract) JOIN links AS other USING (mac)
    WHERE other.contract <> links.contract
),
walks(contract, hops, source_contract) AS (
    SELECT contract, 0, contract FROM profiles WHERE customer_taste <> 'Error'
    UNION ALL
    SELECT steps.contract, hops + 1, min(source_contract)
    FROM walks JOIN steps ON origin = walks.contract
    WHERE hops < (SELECT count(*) FROM tasteless)
    GROUP BY steps.contract, hops
),
nearest AS (SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY contract ORDER BY hops) = 1)
SELECT tasteless.contract, hops, source_contract, coalesce(customer_taste, 'Error') AS inferred_taste
FROM tasteless LEFT JOIN nearest USING (contract) LEFT JOIN profiles ON profiles.contract = source_contract
