WITH starts AS (
    SELECT msg_partition, last(next_offset ORDER BY committed_at, commit_id) AS start
    FROM consumer_commits WHERE consumer_group = 'landing' GROUP BY ALL)
SELECT msg_partition, msg_offset, msg_time, doc AS content
FROM ${message_objects} LEFT JOIN starts USING (msg_partition)
WHERE doc IS NOT NULL AND (start IS NULL OR msg_offset >= start)
