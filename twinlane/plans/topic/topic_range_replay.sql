WITH bounds AS (
    SELECT msg_partition,
        coalesce(min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-01-24 00:00:00+00'), max(msg_offset) + 1) AS low,
        coalesce(min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2024-01-27 00:00:00+00'), max(msg_offset) + 1) AS high
    FROM topic_messages GROUP BY ALL)
SELECT msg_partition, msg_offset,
    row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS new_offset, msg_time, msg_value
FROM topic_messages JOIN bounds USING (msg_partition)
WHERE msg_offset >= low AND msg_offset < high
