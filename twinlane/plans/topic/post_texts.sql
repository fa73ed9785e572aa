-- Adds the post fields, all as text, to the caller's objects.
SELECT *,
    doc ->> 'category' AS category, doc ->> 'index' AS index, doc ->> 'unique_id' AS unique_id,
    doc ->> 'title' AS title, doc ->> 'description' AS description, doc ->> 'follower_count' AS follower_count,
    doc ->> 'tag_list' AS tag_list, doc ->> 'is_image_or_video' AS is_image_or_video,
    doc ->> 'image_src' AS image_src, doc ->> 'downloaded' AS downloaded, doc ->> 'save_location' AS save_location
FROM objects
