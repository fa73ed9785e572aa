WITH wide AS ${table_activity}
SELECT query_name || '_' || column_name AS metric, datname, schemaname, relname, kind, help, value
FROM ${table_measures} JOIN metric_specs USING (query_name, column_name)
WHERE kind IN ('COUNTER', 'GAUGE')
