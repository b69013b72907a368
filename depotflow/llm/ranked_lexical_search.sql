WITH words AS (
    SELECT side, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT 'doc' AS side, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
        UNION ALL SELECT 'item', item_id, NULL, text FROM benchmark)),
postings AS MATERIALIZED (
    SELECT id AS doc_id, row_no, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY row_no))::BIGINT AS n
    FROM words WHERE side = 'doc' GROUP BY id, row_no, term),
corpus AS (SELECT count(DISTINCT row_no) AS documents, sum(tf)::BIGINT AS terms FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents),
scores AS (
    SELECT id AS item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM words WHERE side = 'item')
        JOIN postings USING (term) JOIN weights USING (term), corpus
    GROUP BY id, doc_id, row_no)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
