SELECT timezone('UTC', sent_at)::DATE AS sent_day,
    count(DISTINCT record_id) FILTER (landed_at < TIMESTAMPTZ '2024-01-15 08:00:00+00') AS rows_before,
    count(DISTINCT record_id) AS rows_after, count(DISTINCT index) AS posts_after,
    CASE rows_before WHEN 0 THEN 'created' WHEN rows_after THEN 'untouched' ELSE 'backfilled' END AS outcome
FROM raw_posts
GROUP BY 1
