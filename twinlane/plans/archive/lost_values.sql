WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY id_index, column_name ORDER BY sent_at DESC, record_id DESC) - 1 AS newer
    FROM ${record_values}
    WHERE id_index IS NOT NULL AND column_name IN ('title', 'description', 'follower_count', 'tag_list', 'image_src'))
SELECT id_index, column_name, value AS lost_value, record_id, newer AS n_records_since
FROM aged
WHERE value NOT IN ${placeholders}
QUALIFY newer > 0 AND newer = min(newer) OVER (PARTITION BY id_index, column_name)
