WITH objects AS ${message_objects}
SELECT msg_partition, msg_offset, msg_time, len(list_distinct(json_keys(doc)))::INT AS n_fields, category, index,
    unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location
FROM ${post_texts}
WHERE doc IS NOT NULL
