WITH records AS (
    SELECT *, row_number() OVER (ORDER BY sent_at, record_id) AS age
    FROM (
        SELECT DISTINCT record_id, sent_at, try_cast(index AS INT) AS id_index,
            timezone('UTC', (timezone('UTC', landed_at) + INTERVAL 16 HOUR)::DATE + INTERVAL 8 HOUR) AS run_at
        FROM raw_posts)),
per_key AS (
    SELECT *, lag(held) OVER (PARTITION BY id_index ORDER BY run_at) AS held_before
    FROM (
        SELECT id_index, run_at, count(*) AS n, max(max(age)) OVER (PARTITION BY id_index ORDER BY run_at) AS held
        FROM records GROUP BY id_index, run_at))
SELECT run_at, sum(n)::BIGINT AS n_new, sum(if(id_index IS NULL, n, 0))::BIGINT AS n_rejected,
    count(id_index) FILTER (held_before IS NULL) AS n_inserted,
    count(id_index) FILTER (held <> held_before) AS n_replaced,
    count(id_index) FILTER (held = held_before) AS n_kept,
    (sum(n_inserted) OVER (ORDER BY run_at))::BIGINT AS table_rows
FROM per_key
GROUP BY run_at
