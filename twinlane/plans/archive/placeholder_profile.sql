SELECT column_name, placeholder, count(*) FILTER (value = placeholder) AS n_exact,
    count(*) FILTER (value <> placeholder AND contains(lower(value), lower(placeholder))) AS n_near,
    n_exact / count(*) AS exact_share
FROM (SELECT *, unnest((SELECT list(placeholder) FROM ${placeholders})) AS placeholder FROM ${record_values})
WHERE column_name NOT IN ('index', 'downloaded')
GROUP BY column_name, placeholder
