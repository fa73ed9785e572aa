WITH batch AS (WITH posts AS (FROM serving_posts) FROM ${serving_values}),
speed AS (WITH posts AS ${stream_upsert} FROM ${serving_values}),
compared AS (
    SELECT id_index, count(batch.id_index) > 0 AS in_batch, count(speed.id_index) > 0 AS in_speed,
        string_agg(column_name, ',' ORDER BY column_name) FILTER (batch.value IS DISTINCT FROM speed.value) AS names
    FROM batch FULL JOIN speed USING (id_index, column_name)
    GROUP BY ALL)
SELECT id_index,
    CASE WHEN NOT in_speed THEN 'batch_only' WHEN NOT in_batch THEN 'speed_only'
        WHEN names IS NULL THEN 'same' ELSE 'different' END AS status,
    CASE WHEN status = 'different' THEN names END AS differing_columns
FROM compared
