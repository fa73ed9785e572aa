WITH posts AS (FROM raw_posts WHERE index IS NOT NULL AND tag_list NOT IN ${placeholders}),
weekly AS (
    SELECT date_trunc('week', timezone('UTC', sent_at))::DATE AS week_start, tag, count(DISTINCT index) AS n
    FROM (SELECT *, unnest(tags) AS tag FROM ${with_tags}) GROUP BY ALL),
rises AS (
    SELECT this.week_start, this.tag, this.n AS n_posts, coalesce(earlier.n, 0) AS n_before, n_posts - n_before AS rise
    FROM weekly AS this
    LEFT JOIN weekly AS earlier ON earlier.tag = this.tag AND earlier.week_start = this.week_start - 7)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, tag))::INT AS place,
    tag, n_posts, n_before, rise
FROM rises
WHERE rise > 0
QUALIFY place <= 20
