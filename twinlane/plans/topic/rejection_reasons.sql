SELECT timezone('UTC', received_at)::DATE AS request_day, error, count(*) AS n_requests,
    count(*) FILTER (errors = [error]) AS n_only_error,
    first(request_id ORDER BY received_at, request_id) AS first_request_id
FROM (SELECT *, unnest(errors) AS error FROM ${checked_requests})
GROUP BY 1, 2
