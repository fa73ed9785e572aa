-- One row per top-level name of the caller's objects, with the type that fits all its values.
WITH members AS (SELECT name, nullif(kind, 'NULL') AS kind, member FROM ${object_members})
SELECT name AS field_name, (row_number() OVER (ORDER BY name))::INT AS field_no,
    CASE
        WHEN count(kind) = 0 THEN 'string'
        WHEN count(kind) = count(try_cast(member ->> '$' AS BIGINT)) FILTER (kind LIKE '%BIGINT') THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS inferred_type,
    count(kind) AS n_files
FROM members
GROUP BY name
