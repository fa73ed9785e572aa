WITH counts AS (SELECT column_name, value, count(*) AS n FROM ${record_values} GROUP BY ALL)
SELECT column_name, sum(if(value IS NULL, n, 0))::BIGINT AS n_null, sum(if(value = '', n, 0))::BIGINT AS n_empty,
    count(value) AS n_distinct, min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name
