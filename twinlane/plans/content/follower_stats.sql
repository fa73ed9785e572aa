WITH posts AS (FROM serving_posts)
SELECT category, count(followers) AS n_readable, count(*) - count(followers) AS n_unreadable,
    avg(followers) AS mean_followers, median(followers) AS median_followers,
    list(followers ORDER BY followers NULLS LAST)[(9 * count(followers) + 9) // 10] AS p90_followers,
    max(followers) AS max_followers
FROM ${with_followers}
GROUP BY category
