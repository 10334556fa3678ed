-- uses: clean_hourly
SELECT ticker, ts,
       close_price / nullif(first_value(close_price) OVER (PARTITION BY ticker ORDER BY ts), 0) * 100 AS close_index,
       if(count(*) OVER six = 6, avg(sentiment_mean) OVER six, NULL) AS sentiment_ma_6,
       if(count(*) OVER six = 6, avg(post_count) OVER six, NULL) AS post_count_ma_6
FROM (SELECT * FROM clean_hourly QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) <= 240)
WINDOW six AS (PARTITION BY ticker ORDER BY ts ROWS 5 PRECEDING)
