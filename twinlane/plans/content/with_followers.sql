-- Adds followers to the caller's posts, worked out in whole thousandths.
SELECT * EXCLUDE (parts),
    (nullif(parts.whole, '') || rpad(parts.fraction, 3, '0'))::BIGINT
        * CASE parts.unit WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END // 1000 AS followers
FROM (
    SELECT *, regexp_extract(follower_count, '^([0-9]{1,9})(?:\.([0-9]{1,3}))?([kM]?)$', ['whole', 'fraction', 'unit'])
        AS parts
    FROM posts)
