WITH held AS (WITH posts AS (FROM serving_posts) FROM ${serving_values}),
loaded AS (WITH posts AS ${newest_posts} FROM ${serving_values})
SELECT id_index, column_name, CASE WHEN held.id_index IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    held.value AS old_value, loaded.value AS new_value
FROM loaded LEFT JOIN held USING (id_index, column_name)
WHERE held.value IS DISTINCT FROM loaded.value
