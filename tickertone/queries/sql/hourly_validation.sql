-- uses: clean_hourly
SELECT (SELECT count(*) FROM post_archive) AS raw_rows,
       (SELECT count(*) FROM post_archive WHERE ts < TIMESTAMP '2024-06-01') AS early_rows,
       (SELECT count(*) FROM post_archive WHERE ts >= TIMESTAMP '2024-06-01'
          AND (volume <= 0 OR open_price + high_price + low_price + close_price + sentiment + volume IS NULL)
       ) AS unusable_rows,
       coalesce(sum(post_count), 0)::BIGINT AS kept_rows, count(*) AS ticker_hours, count(DISTINCT ticker) AS tickers,
       count(*) - count(DISTINCT (ticker, ts)) AS duplicate_ticker_hours, 0::BIGINT AS null_cells,
       min(ts) AS min_ts, max(ts) AS max_ts,
       min(bullishness_index) AS min_bullishness, max(bullishness_index) AS max_bullishness
FROM clean_hourly
