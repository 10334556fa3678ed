-- uses: valid_finance_window
SELECT ticker, ts, arg_min(COLUMNS('_price$|volume'), row_id),
       avg(sentiment) AS sentiment_mean, median(sentiment) AS sentiment_median,
       coalesce(stddev_samp(sentiment), 0) AS sentiment_std,
       min(sentiment) AS sentiment_min, max(sentiment) AS sentiment_max,
       count(*) FILTER (sentiment > 0.05::DOUBLE) AS positive_post_count,
       count(*) FILTER (sentiment < -0.05::DOUBLE) AS negative_post_count,
       count(*) FILTER (abs(sentiment) <= 0.05::DOUBLE) AS neutral_post_count,
       count(*) AS post_count,
       (positive_post_count - negative_post_count) / count(*) AS bullishness_index
FROM valid_finance_window
GROUP BY ticker, ts
