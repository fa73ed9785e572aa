WITH loaded AS (
    SELECT post.* FROM ${cleaned_files}
    QUALIFY row_number() OVER (PARTITION BY id_index ORDER BY modified_at DESC, file_path DESC) = 1)
SELECT * EXCLUDE (written_at) FROM serving_posts ANTI JOIN loaded USING (id_index)
UNION ALL
SELECT * FROM loaded
