WITH overdue AS (
    SELECT * FROM table_stats
    QUALIFY bool_and(5 * n_dead_tup > 250 + n_live_tup)
        OVER (PARTITION BY server_id, datname, schemaname, relname ORDER BY scraped_at DESC))
SELECT server_id, datname, schemaname, relname, n_dead_tup,
    n_dead_tup / nullif(n_dead_tup + n_live_tup, 0) AS dead_share,
    coalesce(greatest(last_vacuum, last_autovacuum), to_timestamp(0)) AS last_vacuumed_at,
    min(scraped_at) OVER same_table AS overdue_since
FROM overdue
WINDOW same_table AS (PARTITION BY server_id, datname, schemaname, relname)
QUALIFY row_number() OVER (same_table ORDER BY scraped_at DESC) = 1
