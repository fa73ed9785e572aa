WITH posts AS (FROM serving_posts)
SELECT id_index, category, unnest(tags) AS tag FROM ${with_tags}
