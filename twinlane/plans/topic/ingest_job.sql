SELECT category, index, unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
    downloaded, save_location
FROM ${checked_requests}
WHERE is_valid
