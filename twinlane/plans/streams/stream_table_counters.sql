SELECT datname, schemaname, relname, n_tup_ins, n_tup_upd, n_tup_del, n_live_tup, n_dead_tup,
    CASE WHEN vacuum_count = 0 THEN last_autovacuum WHEN autovacuum_count = 0 THEN last_vacuum
        ELSE greatest(last_vacuum, last_autovacuum) END AS last_vacuumed_at
FROM ${table_activity}
