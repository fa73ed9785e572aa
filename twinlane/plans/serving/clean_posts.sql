SELECT post.* FROM ${cleaned_records}
