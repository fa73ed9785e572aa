WITH records AS (FROM raw_posts)
SELECT * FROM ${cleaned}
