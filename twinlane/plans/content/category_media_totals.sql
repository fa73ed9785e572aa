SELECT ['both', 'category', 'media', 'total'][grouping(category, is_image_or_video) + 1] AS grain,
    category, is_image_or_video, count(*) AS n_posts, count(*) FILTER (downloaded = 1) AS n_downloaded,
    n_downloaded / n_posts AS download_rate
FROM serving_posts
GROUP BY CUBE (category, is_image_or_video)
HAVING n_posts > 0
