-- uses: clean_hourly
SELECT ticker, ts, (close_price - open_price) / nullif(open_price, 0) AS hourly_return,
       (high_price - low_price) / nullif(open_price, 0) AS high_low_range, ln(1 + volume) AS log_volume,
       close_price / nullif(lag(close_price, 1) OVER series, 0) - 1 AS close_return_1,
       close_price / nullif(lag(close_price, 6) OVER series, 0) - 1 AS close_return_6,
       close_price / nullif(lag(close_price, 24) OVER series, 0) - 1 AS close_return_24
FROM clean_hourly
WINDOW series AS (PARTITION BY ticker ORDER BY ts)
