-- uses: merge_posts_bars
SELECT * FROM (
    SELECT hit_id, ticker, ts, text, sentiment, post_count,
           coalesce(last_value(COLUMNS('_price$|volume') IGNORE NULLS) OVER earlier,
                    first_value(COLUMNS('_price$|volume') IGNORE NULLS) OVER later)
    FROM merge_posts_bars
    WINDOW earlier AS (PARTITION BY ticker ORDER BY ts),
           later AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
WHERE close_price IS NOT NULL AND sentiment IS NOT NULL AND volume > 0
