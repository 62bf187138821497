-- Components of the documents whose sets of three-word shingles have a Jaccard index of 0.9, from all pairs.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM numbered
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY row_no ORDER BY position)
    QUALIFY position <= greatest(n_words - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.row_no <> other.row_no
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM numbered
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE row_no = numbered.row_no) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE row_no = numbered.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE row_no = numbered.row_no) AS n_links
FROM numbered
