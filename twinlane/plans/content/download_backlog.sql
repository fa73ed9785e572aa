SELECT lower(regexp_extract(image_src, '^https?://([^/]*)', 1)) AS host, count(*) AS n_posts,
    count(*) FILTER (downloaded = 0) AS n_pending,
    count(*) FILTER (downloaded IS NULL OR downloaded NOT IN (0, 1)) AS n_unclear,
    count(DISTINCT image_src) FILTER (downloaded IN (0, 1)) - count(DISTINCT image_src) FILTER (downloaded = 1)
        AS n_to_fetch,
    min(written_at) FILTER (downloaded = 0) AS oldest_pending_at
FROM serving_posts
WHERE host <> ''
GROUP BY host
