WITH worded AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(coalesce(title, ''), '[\p{L}\p{N}]+')] AS in_title,
        [lower(word) FOR word IN regexp_extract_all(coalesce(description, ''), '[\p{L}\p{N}]+')] AS in_description
    FROM serving_posts)
SELECT id_index, category, title, len([word FOR word IN in_title IF word IN ('winter', 'ideas')])::INT AS title_hits,
    len([word FOR word IN in_description IF word IN ('winter', 'ideas')])::INT AS description_hits
FROM worded
WHERE list_has_all(in_title || in_description, ['winter', 'ideas'])
