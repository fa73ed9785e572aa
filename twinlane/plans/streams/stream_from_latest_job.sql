SELECT msg_partition, msg_offset, post.* FROM ${cleaned_messages}
QUALIFY max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) >= TIMESTAMPTZ '2024-01-27 00:00:00+00'
