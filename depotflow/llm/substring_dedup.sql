WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
repeated AS (
    SELECT doc, start FROM (
        SELECT doc, unnest(range(1, len(words) - 33)) AS start,
            unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
        FROM docs)
    QUALIFY count(*) OVER (PARTITION BY passage) > 1),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc, unnest(range(start, start + 35)) AS place FROM repeated) USING (doc, place)
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
