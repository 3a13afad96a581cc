WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM document_terms),
factors AS (
    SELECT doc_id, 25 + 75 * count(*) * n_documents // n_terms AS factor
    FROM document_terms, corpus GROUP BY doc_id, n_documents, n_terms
),
postings AS (SELECT term, doc_id, count(*) AS occurrences FROM document_terms GROUP BY ALL),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM postings, corpus GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id,
           CAST(sum(weight * (1000000000 * occurrences // (1000 * occurrences + 8 * factor))) AS BIGINT) AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
