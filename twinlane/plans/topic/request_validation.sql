SELECT request_id, is_valid, coalesce(array_to_string(errors, ','), '') AS errors FROM ${checked_requests}
