WITH records AS (
    FROM raw_posts WHERE index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index, sent_at ORDER BY record_id DESC) = 1),
changes AS (
    SELECT index, sent_at, struct_pack(title, category, unique_id, description, follower_count, tag_list,
        is_image_or_video, image_src, downloaded, save_location) AS state
    FROM ${without_placeholders}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY index ORDER BY sent_at))
SELECT index AS id_index, row_number() OVER history AS version_no, sent_at AS valid_from,
    lead(sent_at) OVER history AS valid_to, state.*
FROM changes
WINDOW history AS (PARTITION BY index ORDER BY sent_at)
