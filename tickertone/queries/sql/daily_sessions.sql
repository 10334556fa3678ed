-- uses: placed_hours
SELECT *, lag(close_ts) OVER by_date AS reference_ts, lag(close_price) OVER by_date AS reference_price,
       lag(close_volume) OVER by_date AS reference_volume
FROM (
    SELECT ticker, market_date, min(ts) AS open_ts, arg_min(open_price, ts) AS open_price, max(ts) AS close_ts,
           arg_max(close_price, ts) AS close_price, arg_max(volume, ts) AS close_volume
    FROM placed_hours WHERE is_market_hour
    GROUP BY ticker, market_date
)
WINDOW by_date AS (PARTITION BY ticker ORDER BY market_date)
