-- uses: clean_hourly
WITH scored AS (
    SELECT ticker, ts, series,
           if(count(*) OVER previous = 24, avg(x) OVER previous, NULL) AS mean,
           if(count(*) OVER previous = 24,
              if(min(x) OVER previous = max(x) OVER previous, 0, stddev_samp(x) OVER previous), NULL) AS std,
           if(std >= 1e-12, greatest(-10, least(10, (x - mean) / std)), 0) AS z
    FROM (
        SELECT ticker, ts, unnest(['volume', 'sentiment', 'post_count']) AS series,
               unnest([volume::DOUBLE, sentiment_mean, post_count::DOUBLE]) AS x
        FROM clean_hourly
    )
    WINDOW previous AS (PARTITION BY ticker, series ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
PIVOT scored ON series IN ('volume', 'sentiment', 'post_count')
USING max(mean) AS mean_24, max(std) AS std_24, max(z) AS z_24
GROUP BY ticker, ts
