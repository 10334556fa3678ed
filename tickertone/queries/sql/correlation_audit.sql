WITH cells AS (
    SELECT sample_id, feature, x,
           list_position(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'log_volume',
                          'hourly_return', 'high_low_range', 'close_return_1', 'close_return_6', 'close_return_24',
                          'volume_z_24', 'sentiment_mean', 'sentiment_ema_4', 'sentiment_ema_24', 'sentiment_z_24',
                          'post_count', 'post_count_z_24', 'bullishness_index'], feature) AS place
    FROM (UNPIVOT (SELECT sample_id, COLUMNS('price|volume|return|range|sentiment|count|index')::DOUBLE
                   FROM feature_rows)
          ON COLUMNS(* EXCLUDE (sample_id)) INTO NAME feature VALUE x)
)
SELECT a.feature AS feature_1, b.feature AS feature_2,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation,
       abs(correlation) AS abs_correlation, coalesce(abs_correlation >= 0.95, false) AS is_high
FROM cells a JOIN cells b ON a.sample_id = b.sample_id AND a.place < b.place
GROUP BY a.feature, b.feature
