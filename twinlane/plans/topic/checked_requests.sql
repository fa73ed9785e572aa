WITH texts AS (SELECT *, body AS text FROM post_requests), objects AS ${json_objects}
SELECT *, len(errors) = 0 AS is_valid FROM ${checked_posts}
