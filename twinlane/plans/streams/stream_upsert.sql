SELECT post.*, msg_time FROM ${cleaned_messages}
WHERE id_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_index ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
