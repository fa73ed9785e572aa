SELECT file_path, post.* FROM ${cleaned_files}
