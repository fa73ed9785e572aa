SELECT file_path, timezone('UTC', modified_at)::DATE AS lake_day, modified_at, content FROM lake_files
