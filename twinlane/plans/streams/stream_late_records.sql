WITH records AS (SELECT DISTINCT record_id, sent_at, timezone('UTC', landed_at)::DATE AS batch FROM raw_posts),
cutoffs AS (
    SELECT batch,
        max(max(sent_at)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR
            AS cutoff
    FROM records GROUP BY batch)
SELECT record_id, CASE WHEN sent_at < cutoff THEN 'late' ELSE 'on_time' END AS destination,
    CASE WHEN sent_at < cutoff THEN (epoch_us(cutoff) - epoch_us(sent_at)) / 1e6 END AS seconds_late
FROM records JOIN cutoffs USING (batch)
