SELECT msg_partition, msg_offset, file_path, (epoch_us(modified_at) - epoch_us(msg_time)) / 1e6 AS delay_seconds
FROM topic_messages
LEFT JOIN lake_files ON encode(content) = msg_value AND modified_at BETWEEN msg_time AND msg_time + INTERVAL 24 HOUR
WHERE octet_length(msg_value) > 0
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY modified_at, file_path) = 1
