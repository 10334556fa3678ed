-- uses: price_history_features sentiment_ema rolling_zscores
SELECT p.*, sentiment_ema_4, sentiment_ema_24, volume_z_24, sentiment_z_24, post_count_z_24
FROM price_history_features p JOIN sentiment_ema USING (ticker, ts) JOIN rolling_zscores USING (ticker, ts)
