-- The words of each document inside ten words of a benchmark item, and those items.
-- Ids have to be unique and not null.
WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
lengths AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE doc_id IS NULL AND words <> []
),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + size], ' ')
            FOR i IN range(len(words) - size + 1)]) AS passage
    FROM split JOIN lengths ON doc_id IS NOT NULL OR size = least(len(words), 10)
),
hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
