WITH posts AS (SELECT DISTINCT * FROM raw_posts WHERE index IS NOT NULL)
SELECT index AS id_index, count(*) AS n_records, first(followers ORDER BY sent_at, record_id) AS first_followers,
    last(followers ORDER BY sent_at, record_id) AS last_followers,
    (last_followers - first_followers) / ((epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 86400e6) AS gain_per_day
FROM ${with_followers}
WHERE followers IS NOT NULL
GROUP BY index
HAVING min(sent_at) < max(sent_at)
