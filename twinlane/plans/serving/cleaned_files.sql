WITH objects AS ${file_objects}, records AS ${posts_with_quoted_integers}
SELECT * FROM ${cleaned} WHERE id_index IS NOT NULL
