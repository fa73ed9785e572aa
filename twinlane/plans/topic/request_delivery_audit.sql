WITH sent AS (
    SELECT *, doc ->> 'unique_id' AS sent_id FROM ${message_objects} WHERE json_type(doc, 'unique_id') = 'VARCHAR')
SELECT request_id, msg_time IS NOT NULL AS delivered, msg_partition, msg_offset,
    (epoch_us(msg_time) - epoch_us(received_at)) / 1e6 AS latency_seconds
FROM ${checked_requests}
LEFT JOIN sent ON sent_id = unique_id AND msg_time BETWEEN received_at AND received_at + INTERVAL 60 SECOND
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY msg_time, msg_partition, msg_offset) = 1
