-- Looks up every window of every benchmark item among the documents' runs of as many words.
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row_no
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION BY NAME
        SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
), words AS (
    SELECT * EXCLUDE (words), least(len(words), 10) AS width,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT * FROM runs WHERE is_item AND len(run) = width
), offered AS (
    SELECT doc_id, place, run[1:w.width] AS run
    FROM runs, (SELECT DISTINCT width FROM windows) w WHERE NOT is_item
), hits AS MATERIALIZED (
    -- Windows that follow each other in both texts share a shift and a streak, and are one match.
    SELECT o.doc_id, o.place, item_id, row_no, width, o.place - w.place AS shift,
        o.place - row_number() OVER (PARTITION BY o.doc_id, row_no, shift ORDER BY o.place) AS streak
    FROM offered o JOIN windows w USING (run)
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM hits)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(length) AS length
    FROM (SELECT doc_id, count(*) + width - 1 AS length FROM hits
        GROUP BY doc_id, row_no, shift, streak, width)
    GROUP BY doc_id
)
SELECT t.doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated, coalesce(length, 0) AS longest_match
FROM (SELECT * FROM texts WHERE NOT is_item) t
LEFT JOIN covered c ON c.doc_id IS NOT DISTINCT FROM t.doc_id
LEFT JOIN longest l ON l.doc_id IS NOT DISTINCT FROM t.doc_id
