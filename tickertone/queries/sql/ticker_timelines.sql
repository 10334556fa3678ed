SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY ts, sample_id) AS point_no,
       sample_id, ts, close_price, sentiment_mean
FROM feature_rows
