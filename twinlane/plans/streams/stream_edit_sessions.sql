WITH edits AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY index ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT record_id, index, sent_at FROM raw_posts WHERE index IS NOT NULL))
SELECT index AS id_index, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_records
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY index ORDER BY sent_at) AS session FROM edits)
GROUP BY index, session
