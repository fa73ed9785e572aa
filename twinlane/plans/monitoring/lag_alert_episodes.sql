WITH scrapes AS (
    SELECT *, count(*) FILTER (lag <= 60) OVER history AS episode, lead(scraped_at) OVER history AS next_at
    FROM ${scrape_lags}
    WINDOW history AS (PARTITION BY server_id ORDER BY scraped_at))
SELECT server_id, min(scraped_at) AS first_at, max(scraped_at) AS last_at, count(*) AS n_scrapes,
    max(lag) AS peak_lag, last(next_at ORDER BY scraped_at) AS recovered_at
FROM scrapes
WHERE lag > 60
GROUP BY server_id, episode
HAVING count(*) >= 3
