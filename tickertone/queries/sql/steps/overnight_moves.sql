-- uses: clean_hourly assign_overnight_hours
SELECT 'overnight' AS target_type, h.ticker, max(h.ts) AS ts, min(h.ts) AS signal_start, max(h.ts) AS signal_end,
       target_ts, reference_ts, date_diff('second', max(h.ts), target_ts) / 3600 AS target_horizon_hours,
       reference_price AS open_price, reference_price AS high_price, reference_price AS low_price,
       reference_price AS close_price, reference_volume AS volume,
       sum(h.sentiment_mean * h.post_count) / sum(h.post_count) AS sentiment_mean,
       median(h.sentiment_median) AS sentiment_median, coalesce(stddev_samp(h.sentiment_mean), 0) AS sentiment_std,
       min(h.sentiment_min) AS sentiment_min, max(h.sentiment_max) AS sentiment_max,
       sum(h.positive_post_count)::BIGINT AS positive_post_count,
       sum(h.negative_post_count)::BIGINT AS negative_post_count,
       sum(h.neutral_post_count)::BIGINT AS neutral_post_count, sum(h.post_count)::BIGINT AS post_count,
       sum(h.positive_post_count - h.negative_post_count) / sum(h.post_count) AS bullishness_index,
       reference_price, target_price, (target_price - reference_price) / reference_price AS target_return
FROM clean_hourly h JOIN assign_overnight_hours USING (ticker, ts)
WHERE reference_price <> 0
GROUP BY h.ticker, target_ts, target_price, reference_ts, reference_price, reference_volume
HAVING target_horizon_hours <= 96
