WITH requests AS ${checked_requests},
rejected AS (
    SELECT request_id, received_at,
        CASE WHEN json_type(doc, 'unique_id') = 'VARCHAR' THEN nullif(unique_id, '') END AS unique_id
    FROM requests WHERE NOT is_valid)
SELECT rejected.request_id, rejected.unique_id, later.request_id AS recovered_by,
    (epoch_us(later.received_at) - epoch_us(rejected.received_at)) / 1e6 AS wait_seconds
FROM rejected
LEFT JOIN (FROM requests WHERE is_valid) AS later
    ON later.unique_id = rejected.unique_id AND later.received_at > rejected.received_at
QUALIFY row_number() OVER (PARTITION BY rejected.request_id ORDER BY later.received_at, later.request_id) = 1
