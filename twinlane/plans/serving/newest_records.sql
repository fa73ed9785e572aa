SELECT * FROM ${cleaned_records}
WHERE id_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_index ORDER BY sent_at DESC, record_id DESC) = 1
