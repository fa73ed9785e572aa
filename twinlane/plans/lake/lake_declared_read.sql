WITH objects AS ${file_objects}
SELECT file_path,
    CASE
        WHEN doc IS NULL THEN 'corrupt'
        WHEN index IS NULL AND json_type(doc, 'index') <> 'NULL' THEN 'mismatch'
        WHEN downloaded IS NULL AND json_type(doc, 'downloaded') <> 'NULL' THEN 'mismatch'
        ELSE 'ok' END AS status,
    category, index, unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
    downloaded, save_location, CASE WHEN status <> 'ok' THEN content END AS raw_text
FROM ${posts_with_bare_integers}
