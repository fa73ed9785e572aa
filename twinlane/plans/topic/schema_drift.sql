WITH objects AS (SELECT timezone('UTC', msg_time)::DATE AS msg_day, doc FROM ${message_objects} WHERE doc IS NOT NULL),
declared AS (
    SELECT unnest(['category', 'index', 'unique_id', 'title', 'description', 'follower_count', 'tag_list',
        'is_image_or_video', 'image_src', 'downloaded', 'save_location']) AS name),
findings AS (
    SELECT msg_day, name, 'unknown' AS finding FROM ${object_members} ANTI JOIN declared USING (name)
    UNION ALL
    SELECT msg_day, name, CASE
        WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'missing'
        WHEN name NOT IN ('index', 'downloaded') THEN CASE WHEN kind <> 'VARCHAR' THEN 'type' END
        WHEN kind NOT IN ('BIGINT', 'UBIGINT') OR try_cast(doc ->> name AS INT) IS NULL THEN 'type' END
    FROM (SELECT *, json_type(doc, '$.' || name) AS kind
        FROM (SELECT *, unnest((SELECT list(name) FROM declared)) AS name FROM objects)))
SELECT msg_day, name AS field_name, finding, count(*) AS n_messages, count(*) / n_objects AS day_share,
    msg_day = min(msg_day) OVER (PARTITION BY name, finding) AS is_new
FROM findings JOIN (SELECT msg_day, count(*) AS n_objects FROM objects GROUP BY ALL) USING (msg_day)
WHERE finding IS NOT NULL
GROUP BY msg_day, name, finding, n_objects
