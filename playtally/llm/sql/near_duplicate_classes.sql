WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE len(words) > 0
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM texts
    )
),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
),
copies AS (SELECT doc_id, count(*) OVER (PARTITION BY words) - 1 AS n_copies FROM texts)
SELECT doc_id, class_id, coalesce(n_links, 0) AS n_links, coalesce(n_copies, 0) AS n_copies
FROM (SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
LEFT JOIN copies USING (doc_id)
