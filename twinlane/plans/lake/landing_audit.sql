WITH sent AS (
    SELECT msg_value AS bytes, count(*) AS n, min(msg_time) AS first_msg_time
    FROM topic_messages WHERE msg_value IS NOT NULL GROUP BY ALL),
landed AS (
    SELECT encode(content) AS bytes, count(*) AS n, min(file_path) AS first_file_path FROM lake_files GROUP BY ALL)
SELECT sha256(bytes) AS digest,
    CASE WHEN landed.n IS NULL THEN 'not_landed' WHEN sent.n IS NULL THEN 'orphan'
        WHEN landed.n < sent.n THEN 'too_few' ELSE 'too_many' END AS status,
    coalesce(sent.n, 0) AS n_messages, coalesce(landed.n, 0) AS n_files, first_msg_time, first_file_path
FROM sent FULL JOIN landed USING (bytes)
WHERE sent.n IS DISTINCT FROM landed.n
