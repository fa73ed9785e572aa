SELECT msg_partition, msg_offset, sent.id_index,
    CASE WHEN sent.id_index IS NULL THEN 'no_key' WHEN held.id_index IS NULL THEN 'new'
        WHEN json_type(doc, 'unique_id') = 'VARCHAR' AND (doc ->> 'unique_id') = held.unique_id THEN 'same_post'
        ELSE 'other_post' END AS status,
    held.category AS stored_category, written_at AS stored_written_at
FROM ${cleaned_messages} AS sent LEFT JOIN serving_posts AS held ON held.id_index = sent.id_index
