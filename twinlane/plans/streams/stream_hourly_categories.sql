SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start,
    CASE WHEN json_type(doc, 'category') = 'VARCHAR' THEN category END AS category,
    count(*) AS n_messages, count(*) FILTER (is_image_or_video = 'video') AS n_videos
FROM ${cleaned_messages}
WHERE doc IS NOT NULL
GROUP BY 1, 2
