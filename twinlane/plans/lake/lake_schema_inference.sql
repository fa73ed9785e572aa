WITH objects AS ${file_objects}
SELECT * FROM ${inferred_types}
