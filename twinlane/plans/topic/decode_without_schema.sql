WITH objects AS ${message_objects}
SELECT msg_partition, msg_offset, name AS field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN member ->> '$' END AS text_value,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (member ->> '$')::DOUBLE END AS number_value,
    CASE kind WHEN 'ARRAY' THEN json_array_length(member)::INT
        WHEN 'OBJECT' THEN len(list_distinct(json_keys(member)))::INT END AS n_items
FROM ${object_members}
UNION ALL
SELECT msg_partition, msg_offset, NULL, 'unreadable', NULL, NULL, NULL FROM objects WHERE doc IS NULL
