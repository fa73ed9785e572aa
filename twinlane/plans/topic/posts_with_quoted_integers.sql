SELECT * REPLACE (
    CASE WHEN regexp_full_match(index, '-?[0-9]+') THEN try_cast(index AS INT) END AS index,
    CASE WHEN regexp_full_match(downloaded, '-?[0-9]+') THEN try_cast(downloaded AS INT) END AS downloaded)
FROM ${post_texts}
