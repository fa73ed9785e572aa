WITH uses AS (SELECT id_index, tag, count(*) OVER (PARTITION BY tag) AS n FROM ${tag_uses})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT id_index) FROM uses) / (a.n * b.n) AS lift
FROM uses AS a JOIN uses AS b ON a.id_index = b.id_index AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
