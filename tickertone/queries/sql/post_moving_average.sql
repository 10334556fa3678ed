SELECT row_id, ticker, ts, close_price,
       if(count(sentiment) OVER five = 5, avg(sentiment) OVER five, NULL) AS sentiment_ma_5
FROM post_archive
WINDOW five AS (PARTITION BY ticker ORDER BY ts, row_id ROWS 4 PRECEDING)
