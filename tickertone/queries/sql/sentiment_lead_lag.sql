-- uses: clean_hourly market_calendar
WITH sessions AS (
    SELECT ticker, sentiment_mean, row_number() OVER w AS place,
           nullif(close_price, 0) / nullif(lag(close_price) OVER w, 0) - 1 AS move
    FROM clean_hourly JOIN market_calendar USING (ticker, ts) WHERE is_market_hour
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), pairs AS (
    SELECT unnest([a.ticker, 'ALL']) AS ticker, (b.place - a.place)::INT AS lead_rows, a.sentiment_mean AS tone, b.move
    FROM sessions a JOIN sessions b ON a.ticker = b.ticker AND abs(b.place - a.place) <= 6 WHERE b.move IS NOT NULL
)
SELECT ticker, lead_rows, count(*) AS pair_count,
       if(count(*) >= 3 AND least(stddev_pop(tone), stddev_pop(move)) >= 1e-12, corr(tone, move), NULL) AS correlation
FROM pairs GROUP BY ticker, lead_rows
