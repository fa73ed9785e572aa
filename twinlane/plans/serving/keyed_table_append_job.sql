SELECT post.*, record_id, date_trunc('week', landed_at)::DATE AS load_week
FROM ${cleaned_records}
WHERE id_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_index ORDER BY load_week DESC, record_id DESC) = 1
