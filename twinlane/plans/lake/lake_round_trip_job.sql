WITH objects AS ${message_objects},
lake AS (SELECT count(*)::INT AS n_columns, map(list(field_name), list(inferred_type)) AS types FROM ${inferred_types})
SELECT msg_partition, msg_offset, n_columns,
    len([name FOR name IN list_distinct(json_keys(doc)) IF json_type(doc, '/' || name) <> 'NULL'])::INT AS n_filled,
    if(types['index'] IN ('string', 'bigint'), doc ->> 'index', NULL) AS index,
    if(types['title'] IN ('string', 'bigint'), doc ->> 'title', NULL) AS title,
    if(types['tag_list'] IN ('string', 'bigint'), doc ->> 'tag_list', NULL) AS tag_list,
    if(types['board'] IN ('string', 'bigint'), doc ->> 'board', NULL) AS board,
    if(types['width'] = 'bigint', doc ->> 'width', NULL)::BIGINT AS width,
    if(types['score'] IN ('double', 'bigint'), doc ->> 'score', NULL)::DOUBLE AS score,
    if(types['promoted'] = 'boolean', doc ->> 'promoted', NULL)::BOOLEAN AS promoted
FROM objects, lake
WHERE doc IS NOT NULL
