SELECT msg_partition, count(*) AS n_messages, count(*) / sum(count(*)) OVER () AS load_share,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (msg_offset > previous + 1) AS n_gaps,
    count(*) FILTER (msg_time < newest - INTERVAL 10 MINUTE) AS n_late,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, lag(msg_offset) OVER earlier AS previous, max(msg_time) OVER earlier AS newest
    FROM topic_messages
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY msg_partition
