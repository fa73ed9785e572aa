WITH records AS (
    SELECT *, first_value(index) OVER (PARTITION BY unique_id ORDER BY sent_at, record_id) AS first_index
    FROM raw_posts
    WHERE index IS NOT NULL AND unique_id <> '' AND unique_id NOT IN ${placeholders})
SELECT unique_id, count(DISTINCT index) AS n_indexes, count(DISTINCT record_id) AS n_records, first_index,
    min(sent_at) FILTER (index <> first_index) AS conflict_at
FROM records
GROUP BY unique_id, first_index
HAVING n_indexes > 1
