WITH pairs AS (
    SELECT *, lag(reading) OVER series AS previous, epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER series) AS span
    FROM (SELECT DISTINCT * FROM table_stats) UNPIVOT (reading FOR counter IN (COLUMNS('^(seq_|idx_|n_tup_)|_count$')))
    WINDOW series AS (PARTITION BY server_id, datname, schemaname, relname, counter ORDER BY scraped_at))
SELECT server_id, datname, schemaname, relname, counter, timezone('UTC', scraped_at)::DATE AS scrape_day,
    sum(if(reading < previous, reading, reading - previous))::BIGINT AS increase,
    count(*) FILTER (reading < previous) AS n_resets, increase / (sum(span) / 1e6) AS per_second
FROM pairs
WHERE previous IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
