-- One row per top-level name of the caller's objects.
SELECT *, json_type(doc, '/' || name) AS kind, doc -> ('/' || name) AS member
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS name FROM objects)
