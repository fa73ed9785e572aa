-- The words of each document that lie in a window of a benchmark item, for DuckDB.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, unnest([words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), widths AS (
    SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM docs
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_place,
        unnest([words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS run
    FROM widths
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first_place, first_place + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
