-- Adds the post fields and the list of errors to the caller's objects.
SELECT *, CASE WHEN doc IS NULL THEN ['body:malformed'] ELSE list_filter(
    list_transform(
        ['category', 'index', 'unique_id', 'title', 'description', 'follower_count', 'tag_list',
         'is_image_or_video', 'image_src', 'downloaded', 'save_location'],
        lambda name: name || ':' || CASE
            WHEN coalesce(json_type(doc, '$.' || name), 'NULL') = 'NULL' THEN 'missing'
            WHEN json_type(doc, '$.' || name) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'type'
            WHEN name NOT IN ('index', 'downloaded') THEN NULL
            WHEN NOT regexp_full_match(json_extract_string(doc, '$.' || name), '-?[0-9]+') THEN 'type'
            WHEN try_cast(json_extract_string(doc, '$.' || name) AS INT) IS NULL THEN 'range' END),
    lambda problem: problem IS NOT NULL) END AS errors
FROM ${posts_with_quoted_integers}
