SELECT * FROM post_archive
