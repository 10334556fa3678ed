-- uses: fill_market_gaps
SELECT row_number() OVER (ORDER BY is_new, id) AS row_id, * EXCLUDE (is_new, id)
FROM (
    SELECT false AS is_new, row_id AS id, * EXCLUDE (row_id) FROM post_archive
    UNION ALL
    SELECT true, * FROM fill_market_gaps
)
QUALIFY row_number() OVER (PARTITION BY ticker, ts, text ORDER BY is_new DESC, id DESC) = 1
