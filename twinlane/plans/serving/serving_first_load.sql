SELECT * FROM ${newest_posts}
