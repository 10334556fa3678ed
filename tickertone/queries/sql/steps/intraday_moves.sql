-- uses: placed_hours
SELECT 'intraday' AS target_type, ticker, ts, ts AS signal_start, ts AS signal_end, target_ts, ts AS reference_ts,
       date_diff('second', ts, target_ts) / 3600 AS target_horizon_hours,
       * EXCLUDE (ticker, ts, target_ts, target_price, market_date, is_market_hour),
       close_price AS reference_price, target_price, (target_price - close_price) / close_price AS target_return
FROM (
    SELECT *, lead(ts) OVER same_day AS target_ts, lead(close_price) OVER same_day AS target_price
    FROM placed_hours WHERE is_market_hour
    WINDOW same_day AS (PARTITION BY ticker, market_date ORDER BY ts)
)
WHERE target_horizon_hours <= 6 AND close_price <> 0
