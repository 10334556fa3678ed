-- uses: delivered_bars
SELECT * EXCLUDE (bar_date)
FROM delivered_bars
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY bar_id DESC) = 1
