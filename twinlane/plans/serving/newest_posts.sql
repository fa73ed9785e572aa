SELECT post.* FROM ${newest_records}
