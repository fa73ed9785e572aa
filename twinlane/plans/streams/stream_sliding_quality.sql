WITH flags AS (
    SELECT DISTINCT record_id, sent_at, list_has_any(
        [category, unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
            save_location],
        (SELECT list(placeholder) FROM ${placeholders})) AS is_flawed
    FROM raw_posts)
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) - to_hours(back) AS window_start, count(*) AS n_records,
    count(*) FILTER (is_flawed) AS n_flawed, n_flawed / n_records AS flawed_share
FROM (SELECT *, unnest(range(6)) AS back FROM flags)
GROUP BY 1
