WITH texts AS (SELECT *, content AS text FROM lake_files)
SELECT * FROM ${json_objects}
