-- One row per key and other serving column of the caller's posts, with the value as text.
SELECT id_index::BIGINT AS id_index, column_name, value
FROM (SELECT * REPLACE (downloaded::VARCHAR AS downloaded) FROM posts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (title, category, unique_id, description, follower_count, tag_list,
    is_image_or_video, image_src, downloaded, save_location))
