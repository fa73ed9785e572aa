WITH partitions AS (SELECT msg_partition FROM consumer_commits UNION SELECT msg_partition FROM topic_messages),
readers AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM consumer_commits)) AS consumer_group, msg_partition
    FROM partitions),
positions AS (
    SELECT consumer_group, msg_partition, last(next_offset ORDER BY committed_at, commit_id) AS position,
        count(*) FILTER (next_offset < previous) AS n_rewinds
    FROM (SELECT *, lag(next_offset) OVER (PARTITION BY consumer_group, msg_partition ORDER BY committed_at, commit_id)
        AS previous FROM consumer_commits)
    GROUP BY ALL)
SELECT consumer_group, readers.msg_partition, position AS next_offset, coalesce(n_rewinds, 0) AS n_rewinds,
    count(msg_offset) AS n_unread, min(msg_time) AS oldest_unread_at
FROM readers
LEFT JOIN positions USING (consumer_group, msg_partition)
LEFT JOIN topic_messages AS messages
    ON messages.msg_partition = readers.msg_partition AND msg_offset >= coalesce(position, -9223372036854775808)
GROUP BY ALL
