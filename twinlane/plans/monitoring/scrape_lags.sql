SELECT DISTINCT *,
    CASE WHEN in_recovery AND last_replay_at < scraped_at
        THEN (epoch_us(scraped_at) - epoch_us(last_replay_at)) / 1e6 ELSE 0 END AS lag
FROM server_status
