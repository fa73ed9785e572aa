SELECT server_id, datname, schemaname, relname, timezone('UTC', scraped_at)::DATE AS scrape_day, gauge,
    count(*) AS n_samples, min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value,
    arg_max(reading, scraped_at) AS closing_value
FROM (SELECT DISTINCT * FROM table_stats) UNPIVOT (reading FOR gauge IN (n_live_tup, n_dead_tup, n_mod_since_analyze))
GROUP BY ALL
