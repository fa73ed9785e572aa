-- The caller's records with null in place of every placeholder.
SELECT
    * EXCLUDE (title, category, unique_id, description, follower_count, tag_list, is_image_or_video, image_src,
        save_location),
    list_filter(
        [COLUMNS(['title', 'category', 'unique_id', 'description', 'follower_count', 'tag_list', 'is_image_or_video',
            'image_src', 'save_location'])],
        lambda found: found NOT IN ('No Title Data Available', 'No description available Story format',
            'User Info Error', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', 'Image src error.'))[1] AS "\0"
FROM records
