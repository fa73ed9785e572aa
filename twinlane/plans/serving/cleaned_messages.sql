WITH objects AS ${message_objects}, records AS ${posts_with_bare_integers}
SELECT * FROM ${cleaned}
