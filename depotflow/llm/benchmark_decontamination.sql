WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE side = 'item' AND len(words) > 0),
windows AS (
    SELECT side, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, widths WHERE side = 'doc' OR width = least(len(words), 10)),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE doc.side = 'doc' AND item.side = 'item')
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE side = 'doc' GROUP BY id, len(words)
