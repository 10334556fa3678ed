-- uses: clean_hourly
SELECT ticker, ts, sentiment_mean,
       list_reduce(so_far, lambda y, x: (1 - 2 / 5) * y + 2 / 5 * x) AS sentiment_ema_4,
       list_reduce(so_far, lambda y, x: (1 - 2 / 25) * y + 2 / 25 * x) AS sentiment_ema_24
FROM (SELECT *, list(sentiment_mean) OVER (PARTITION BY ticker ORDER BY ts) AS so_far FROM clean_hourly)
