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
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(greatest(len(words) - 12, 1)), lambda n: array_to_string(words[n + 1:n + 13], ' ')
    )) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, width, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1), lambda n: array_to_string(words[n + 1:n + width], ' ')
    )) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM stretches JOIN item_windows USING (width, passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
