-- One row per distinct record and post field, with the value as text.
SELECT record_id, sent_at, id_index, column_name, value
FROM (
    SELECT DISTINCT * REPLACE (index::VARCHAR AS index, downloaded::VARCHAR AS downloaded), index AS id_index
    FROM raw_posts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (category, index, unique_id, title, description, follower_count,
    tag_list, is_image_or_video, image_src, downloaded, save_location))
