SELECT * REPLACE (
    CASE WHEN json_type(doc, 'index') <> 'VARCHAR' THEN index END AS index,
    CASE WHEN json_type(doc, 'downloaded') <> 'VARCHAR' THEN downloaded END AS downloaded)
FROM ${posts_with_quoted_integers}
