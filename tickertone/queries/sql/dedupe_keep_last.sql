SELECT *, count(*) OVER (PARTITION BY ticker, ts, text) AS copies
FROM post_archive
QUALIFY row_number() OVER (PARTITION BY ticker, ts, text ORDER BY row_id DESC) = 1
