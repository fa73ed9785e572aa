SELECT oversized.*, id_index IS NOT NULL AS hits_stored_row, unique_id AS stored_unique_id
FROM (
    SELECT index AS raw_index, count(DISTINCT record_id) AS n_records,
        (((index::HUGEINT + 2147483648) & 4294967295) - 2147483648)::INT AS wrapped_index
    FROM raw_posts WHERE index NOT BETWEEN -2147483648 AND 2147483647 GROUP BY index) AS oversized
LEFT JOIN serving_posts ON id_index = wrapped_index
