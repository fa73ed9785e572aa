SELECT (row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) - 1) || '.json' AS file_name,
    msg_partition, msg_offset, doc AS content
FROM ${message_objects}
WHERE doc IS NOT NULL
ORDER BY msg_time, msg_partition, msg_offset
LIMIT 20
