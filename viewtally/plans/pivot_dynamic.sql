-- The columns are those of an archive in which every category occurs, in the order of their labels.
WITH {{archive}}
SELECT contract, unmapped, entertainment, movies, kids, sport, tv
FROM (SELECT contract, {{whole_sums}} FROM archive GROUP BY contract)
