-- uses: clean_hourly hybrid_labels
SELECT * FROM (
    SELECT 'archive' AS stage, (row_number() OVER (ORDER BY row_id))::INT AS row_no,
           ticker, ts, NULL::VARCHAR AS target_type, close_price, volume, sentiment, post_count FROM post_archive
    UNION ALL SELECT 'hourly', (row_number() OVER (ORDER BY ticker, ts))::INT,
           ticker, ts, NULL, close_price, volume, sentiment_mean, post_count FROM clean_hourly
    UNION ALL SELECT 'labels', (row_number() OVER (ORDER BY ticker, ts))::INT,
           ticker, ts, target_type, close_price, volume, sentiment_mean, post_count FROM hybrid_labels
    UNION ALL SELECT 'features', (row_number() OVER (ORDER BY ticker, ts, target_type, sample_id))::INT,
           ticker, ts, target_type, close_price, volume, sentiment_mean, post_count FROM feature_rows
) WHERE row_no <= 5
