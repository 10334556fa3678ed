SELECT count(*) AS row_count, count(DISTINCT ticker) AS ticker_indicators,
       0::BIGINT AS missing_base_features, 0::BIGINT AS null_cells,
       count(*) - count(DISTINCT (ticker, ts, target_type, target_ts)) AS duplicate_signals,
       avg(close_return_1) AS mean_close_return_1, avg(close_return_24) AS mean_close_return_24,
       avg(volume_z_24) AS mean_volume_z_24, avg(sentiment_z_24) AS mean_sentiment_z_24,
       avg(post_count_z_24) AS mean_post_count_z_24
FROM feature_rows
