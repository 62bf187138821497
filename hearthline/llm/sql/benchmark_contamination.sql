-- The words of each document that lie in an occurrence of ten words of a benchmark item, or of a whole shorter item.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS stretches
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT *, regexp_replace(stretch, '^[\x00-\x2F\x3A-\x60\x7B-\x7F]+', '') AS word,
           sum(length(stretch)) OVER (PARTITION BY row_no ORDER BY position)::BIGINT AS word_end
    FROM (
        SELECT row_no, is_item, id, len(stretches) AS n_words, unnest(stretches) AS stretch,
               generate_subscripts(stretches, 1) AS position
        FROM texts
    )
), phrases AS MATERIALIZED (
    SELECT row_no, is_item, id, n_words, position, word, string_agg(word || ' ', '') OVER (
        PARTITION BY row_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM words
), occurrences AS (
    SELECT doc.row_no, doc.position, item.id AS item_id, 10 AS width
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.position + 9 <= item.n_words
    UNION ALL
    SELECT doc.row_no, doc.position, item.id, item.n_words
    FROM phrases AS doc JOIN phrases AS item USING (word)
    WHERE NOT doc.is_item AND item.is_item AND item.position = 1 AND item.n_words < 10
      AND starts_with(doc.phrase, item.phrase)
), hits AS (
    SELECT DISTINCT row_no, unnest(range(position, position + width)) AS position FROM occurrences
), runs AS (
    SELECT row_no, count(*) AS n_hit, {'start': min(word_end - length(word)), 'end': max(word_end)} AS span
    FROM (
        SELECT *, position - row_number() OVER (PARTITION BY row_no ORDER BY position) AS run
        FROM hits JOIN words USING (row_no, position)
    )
    GROUP BY row_no, run
)
SELECT id AS doc_id, len(stretches) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated,
       coalesce(found, []) AS spans
FROM texts
LEFT JOIN (
    SELECT row_no, sum(n_hit)::BIGINT AS hit, list_sort(list(span)) AS found FROM runs GROUP BY ALL
) USING (row_no)
LEFT JOIN (
    SELECT row_no, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM occurrences WHERE item_id IS NOT NULL GROUP BY ALL
) USING (row_no)
WHERE NOT is_item
