SELECT category, count(*) AS n_posts, count(*) / sum(count(*)) OVER () AS post_share,
    count(*) FILTER (is_image_or_video = 'video') AS n_videos, count(*) FILTER (downloaded = 1) AS n_downloaded,
    count(title || description || follower_count || tag_list || image_src) AS n_complete,
    count(DISTINCT image_src) FILTER (image_src <> '') AS n_images
FROM serving_posts
GROUP BY category
