-- The caller's records, cleaned, with the serving columns in the struct post.
SELECT *, struct_pack(id_index, title, category, unique_id, description, follower_count, tag_list,
    is_image_or_video, image_src, downloaded, save_location) AS post
FROM (
    SELECT * REPLACE (try_cast(downloaded AS INT) AS downloaded), try_cast(index AS INT) AS id_index
    FROM ${without_placeholders})
