-- Compares every two rows that share a three-word shingle, and follows the links to their ends.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), pairs AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
        AND a.doc_id IS NOT NULL AND b.doc_id IS NOT NULL
), reached AS (
    SELECT row_no, doc_id FROM sizes
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(r.doc_id) FROM reached r WHERE r.row_no = s.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE one = s.row_no) AS n_links
FROM sizes s
