WITH posts AS (FROM serving_posts)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY followers DESC, id_index))::INT AS place,
    id_index, title, followers
FROM ${with_followers}
WHERE followers IS NOT NULL
QUALIFY place <= 10
