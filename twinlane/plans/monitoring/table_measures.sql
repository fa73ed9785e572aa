-- One row per measure of the caller's wide rows, with times as Unix seconds.
SELECT *, 'pg_stat_user_tables' AS query_name
FROM (
    SELECT COLUMNS('^(server_id|scraped_at|.*name)$'), COLUMNS('^(seq_|idx_|n_)|_count$')::DOUBLE,
        coalesce(epoch_us(COLUMNS('^last_')) / 1e6, 0)
    FROM wide)
UNPIVOT (value FOR column_name IN (COLUMNS('^(seq_|idx_|n_|last_)|_count$')))
