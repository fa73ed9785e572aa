WITH counted AS (WITH posts AS (FROM serving_posts) FROM ${with_followers}), posts AS (FROM counted)
SELECT id_index, category, followers, tags,
    CASE lower(is_image_or_video) WHEN 'video' THEN true WHEN 'image' THEN false END AS is_video,
    CASE downloaded WHEN 1 THEN true WHEN 0 THEN false END AS is_downloaded
FROM ${with_tags}
