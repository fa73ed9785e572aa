WITH fresher AS (
    SELECT speed.* EXCLUDE (msg_time) FROM ${stream_upsert} AS speed LEFT JOIN serving_posts USING (id_index)
    WHERE written_at IS NULL OR msg_time > written_at)
SELECT * EXCLUDE (written_at), 'batch' AS layer FROM serving_posts ANTI JOIN fresher USING (id_index)
UNION ALL
SELECT *, 'speed' FROM fresher
