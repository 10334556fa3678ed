-- uses: collected_archive
SELECT * EXCLUDE (row_id) FROM collected_archive
