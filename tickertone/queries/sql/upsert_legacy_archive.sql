-- uses: load_merged_csv
SELECT * EXCLUDE (row_id), count(*) OVER (PARTITION BY ticker, ts, text) AS versions
FROM (SELECT *, 'archive' AS origin FROM post_archive UNION ALL SELECT *, 'legacy' FROM load_merged_csv)
QUALIFY row_number() OVER (PARTITION BY ticker, ts, text ORDER BY origin, row_id DESC) = 1
