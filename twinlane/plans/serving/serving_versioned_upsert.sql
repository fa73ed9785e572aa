WITH winners AS (
    SELECT post.*, sent_at FROM ${newest_records} LEFT JOIN serving_posts USING (id_index)
    WHERE written_at IS NULL OR sent_at > written_at)
SELECT * RENAME (written_at AS version_at) FROM serving_posts ANTI JOIN winners USING (id_index)
UNION ALL
SELECT * FROM winners
