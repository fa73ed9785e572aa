-- Adds the list tags to the caller's posts.
SELECT * EXCLUDE (parts), list_filter(parts, lambda tag, place: tag <> '' AND list_position(parts, tag) = place) AS tags
FROM (SELECT *, [lower(trim(tag, ' ')) FOR tag IN string_split(coalesce(tag_list, ''), ',')] AS parts FROM posts)
