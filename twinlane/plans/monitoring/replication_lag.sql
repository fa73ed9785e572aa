SELECT datname, is_replica, max(ts) FILTER (op IN ('insert', 'update', 'hot_update', 'delete')) AS last_change_at,
    CASE WHEN NOT is_replica THEN 0
        ELSE greatest(0, (epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(last_change_at)) / 1e6)
        END AS lag_seconds
FROM table_ops
GROUP BY datname, is_replica
