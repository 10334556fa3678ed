-- uses: read_posts read_bars
SELECT hit_id, ticker, ts, text, sentiment, count(*) OVER (PARTITION BY ticker, ts) AS post_count,
       open_price, high_price, low_price, close_price, volume, bar_id IS NOT NULL AS has_bar
FROM read_posts LEFT JOIN read_bars USING (ticker, ts)
