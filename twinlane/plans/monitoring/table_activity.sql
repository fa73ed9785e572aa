WITH ops AS (
    SELECT *, coalesce(n_rows, 0) AS n,
        coalesce(ts > max(ts) FILTER (op IN ('vacuum', 'autovacuum')) OVER same_table, true) AS since_vacuum,
        coalesce(ts > max(ts) FILTER (op IN ('analyze', 'autoanalyze')) OVER same_table, true) AS since_analyze
    FROM (SELECT DISTINCT * FROM table_ops)
    WINDOW same_table AS (PARTITION BY datname, schemaname, relname))
SELECT datname, schemaname, relname,
    count(*) FILTER (op = 'seq_scan') AS seq_scan,
    sum(if(op = 'seq_scan', n, 0))::BIGINT AS seq_tup_read,
    count(*) FILTER (op = 'idx_scan') AS idx_scan,
    sum(if(op = 'idx_scan', n, 0))::BIGINT AS idx_tup_fetch,
    sum(if(op = 'insert', n, 0))::BIGINT AS n_tup_ins,
    sum(if(op IN ('update', 'hot_update'), n, 0))::BIGINT AS n_tup_upd,
    sum(if(op = 'delete', n, 0))::BIGINT AS n_tup_del,
    sum(if(op = 'hot_update', n, 0))::BIGINT AS n_tup_hot_upd,
    greatest(n_tup_ins - n_tup_del, 0) AS n_live_tup,
    sum(if(op IN ('update', 'hot_update', 'delete') AND since_vacuum, n, 0))::BIGINT AS n_dead_tup,
    sum(if(op IN ('insert', 'update', 'hot_update', 'delete') AND since_analyze, n, 0))::BIGINT AS n_mod_since_analyze,
    coalesce(max(ts) FILTER (op = 'vacuum'), to_timestamp(0)) AS last_vacuum,
    coalesce(max(ts) FILTER (op = 'autovacuum'), to_timestamp(0)) AS last_autovacuum,
    coalesce(max(ts) FILTER (op = 'analyze'), to_timestamp(0)) AS last_analyze,
    coalesce(max(ts) FILTER (op = 'autoanalyze'), to_timestamp(0)) AS last_autoanalyze,
    count(*) FILTER (op = 'vacuum') AS vacuum_count,
    count(*) FILTER (op = 'autovacuum') AS autovacuum_count,
    count(*) FILTER (op = 'analyze') AS analyze_count,
    count(*) FILTER (op = 'autoanalyze') AS autoanalyze_count
FROM ops
GROUP BY datname, schemaname, relname
