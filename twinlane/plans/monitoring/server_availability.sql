WITH scrapes AS (
    SELECT *, started_at <> lag(started_at) OVER history AS restarted,
        in_recovery <> lag(in_recovery) OVER history AS changed_role,
        (epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER history)) / 1e6 AS gap
    FROM (SELECT DISTINCT * FROM server_status)
    WINDOW history AS (PARTITION BY server_id ORDER BY scraped_at))
SELECT server_id, count(*) AS n_scrapes, count(*) FILTER (restarted) AS n_restarts,
    count(*) FILTER (changed_role) AS n_role_changes, count(*) FILTER (gap > 450) AS n_gaps,
    max(gap) AS longest_gap_seconds,
    arg_max(epoch_us(scraped_at) - epoch_us(started_at), scraped_at) / 1e6 AS uptime_seconds,
    arg_max(in_recovery, scraped_at) AS in_recovery
FROM scrapes
GROUP BY server_id
