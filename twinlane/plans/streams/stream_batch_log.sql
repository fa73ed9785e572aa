SELECT dense_rank() OVER (ORDER BY batch_day) - 1 AS batch_no, *,
    (sum(n_messages) OVER (PARTITION BY msg_partition ORDER BY batch_day))::BIGINT AS total_messages
FROM (
    SELECT timezone('UTC', msg_time)::DATE AS batch_day, msg_partition, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) AS n_messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
    FROM topic_messages GROUP BY ALL)
