WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[start:start + 9], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id, size, unnest(generate_series(1, len(words) - size + 1)) AS start, unnest([
        array_to_string(words[first:first + size - 1], ' ')
        FOR first IN generate_series(1, len(words) - size + 1)
    ]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT
        id,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS word
        FROM document_windows JOIN item_windows USING (size, phrase)
    )
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
