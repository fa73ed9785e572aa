SELECT server_id, datname, schemaname, relname, scraped_at,
    * EXCLUDE (server_id, datname, schemaname, relname, scraped_at) REPLACE (
        coalesce(last_vacuum, to_timestamp(0)) AS last_vacuum,
        coalesce(last_autovacuum, to_timestamp(0)) AS last_autovacuum,
        coalesce(last_analyze, to_timestamp(0)) AS last_analyze,
        coalesce(last_autoanalyze, to_timestamp(0)) AS last_autoanalyze)
FROM table_stats
QUALIFY row_number() OVER (PARTITION BY server_id, datname, schemaname, relname ORDER BY scraped_at DESC) = 1
