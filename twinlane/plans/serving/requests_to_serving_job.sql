WITH records AS (FROM ${checked_requests} WHERE is_valid)
SELECT post.* FROM ${cleaned}
QUALIFY row_number() OVER (PARTITION BY id_index ORDER BY received_at DESC, request_id DESC) = 1
