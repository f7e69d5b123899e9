-- The smallest id that each document reaches at a Jaccard index of 0.85 on 4-word shingles.
-- Ids have to be unique and not null.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
        FOR i IN range(greatest(len(words) - 3, sign(len(words))))]) AS shingles
    FROM split
),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM elements AS a JOIN elements AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
