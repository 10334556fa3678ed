-- uses: read_posts delivered_bars bar_fetch_window
WITH run_bars AS (
    SELECT w.run_id, b.*
    FROM bar_fetch_window w JOIN delivered_bars b ON bar_date >= start_date AND bar_date < end_date
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker, ts ORDER BY bar_id DESC) = 1
), merged AS (
    SELECT * FROM read_posts LEFT JOIN run_bars USING (run_id, ticker, ts)
), filled AS (
    SELECT hit_id AS id, ticker, ts, text, sentiment, count(*) OVER (PARTITION BY run_id, ticker, ts) AS post_count,
           coalesce(last_value(COLUMNS('_price$|volume') IGNORE NULLS) OVER earlier,
                    first_value(COLUMNS('_price$|volume') IGNORE NULLS) OVER later),
           run_id
    FROM merged
    WINDOW earlier AS (PARTITION BY run_id, ticker ORDER BY ts),
           later AS (PARTITION BY run_id, ticker ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (id)
FROM (
    SELECT * FROM filled WHERE close_price IS NOT NULL AND sentiment IS NOT NULL AND volume > 0
    UNION ALL
    SELECT *, NULL FROM post_archive
)
QUALIFY row_number() OVER (PARTITION BY ticker, ts, text ORDER BY run_id DESC NULLS LAST, id DESC) = 1
