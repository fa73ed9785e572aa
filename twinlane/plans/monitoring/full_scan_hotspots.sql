WITH daily AS (
    SELECT timezone('UTC', ts)::DATE AS op_day, datname, schemaname, relname,
        count(*) FILTER (op = 'seq_scan') AS seq_scan, count(*) FILTER (op = 'idx_scan') AS idx_scan,
        coalesce(sum(n_rows) FILTER (op = 'seq_scan'), 0)::BIGINT AS seq_tup_read
    FROM (SELECT DISTINCT * FROM table_ops) GROUP BY ALL)
SELECT op_day,
    (row_number() OVER (PARTITION BY op_day
        ORDER BY seq_tup_read DESC, datname NULLS FIRST, schemaname NULLS FIRST, relname NULLS FIRST))::INT AS place,
    * EXCLUDE (op_day), seq_scan / (seq_scan + idx_scan) AS seq_share
FROM daily
WHERE seq_scan > 0
QUALIFY place <= 10
