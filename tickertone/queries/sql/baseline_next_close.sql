SELECT row_id, ticker, ts, open_price, high_price, low_price, close_price, volume, sentiment, post_count,
       lead(close_price) OVER (PARTITION BY ticker ORDER BY ts, row_id) AS next_close,
       (next_close > close_price)::INT AS target_direction
FROM post_archive
QUALIFY next_close IS NOT NULL
