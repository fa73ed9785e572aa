SELECT msg_partition, msg_offset, msg_time, post.*
FROM ${cleaned_messages} AS message
WHERE NOT EXISTS (FROM serving_posts AS stored WHERE stored.id_index = message.id_index AND written_at >= msg_time)
