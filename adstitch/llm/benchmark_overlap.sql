WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT is_item, id, n, first, words[first : first + n - 1] AS stretch
    FROM texts, lengths, unnest(range(1, len(words) - n + 2)) AS starts(first)
    WHERE NOT is_item OR n = least(len(words), 10)),
hits AS (
    SELECT d.id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT i.id::VARCHAR)) AS items
    FROM stretches d JOIN stretches i ON d.stretch = i.stretch AND i.is_item AND NOT d.is_item,
         unnest(range(d.first, d.first + d.n)) AS places(place)
    GROUP BY d.id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
