SELECT time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start, count(DISTINCT server_id) AS n_replicas,
    count(*) AS n_scrapes, list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag,
    first(server_id ORDER BY lag DESC, server_id) AS worst_server_id
FROM ${scrape_lags}
WHERE in_recovery
GROUP BY 1
