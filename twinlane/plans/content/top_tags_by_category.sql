SELECT category, (row_number() OVER (PARTITION BY category ORDER BY n_posts DESC, tag))::INT AS place, tag, n_posts,
    n_posts / (SELECT count(*) FROM serving_posts WHERE category IS NOT DISTINCT FROM counts.category) AS category_share
FROM (SELECT category, tag, count(*) AS n_posts FROM ${tag_uses} GROUP BY ALL) AS counts
QUALIFY place <= 10
