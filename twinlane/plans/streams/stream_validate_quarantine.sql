WITH objects AS ${message_objects}
SELECT msg_partition, msg_offset, CASE WHEN len(errors) = 0 THEN 'accepted' ELSE 'quarantine' END AS destination,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN errors::VARCHAR LIKE '%:missing%' THEN 'missing'
        WHEN len(errors) > 0 THEN 'type' END AS reason,
    CASE WHEN len(errors) = 0 THEN index END AS id_index
FROM ${checked_posts}
