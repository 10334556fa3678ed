-- uses: clean_hourly
SELECT * FROM (VALUES
    ('raw_rows', (SELECT count(*) FROM post_archive), NULL),
    ('raw_columns', 10, NULL),
    ('tickers', (SELECT count(DISTINCT ticker) FROM post_archive), NULL),
    ('ticker_hours', (SELECT count(DISTINCT (ticker, ts)) FROM post_archive), NULL),
    ('duplicate_post_keys', (SELECT count(*) - count(DISTINCT (ticker, ts, text)) FROM post_archive), NULL),
    ('ts_min', NULL, (SELECT min(ts) FROM post_archive)),
    ('ts_max', NULL, (SELECT max(ts) FROM post_archive)),
    ('clean_ticker_hours', (SELECT count(*) FROM clean_hourly), NULL),
    ('labelled_rows', (SELECT count(*) FROM feature_rows), NULL),
    ('feature_columns', (SELECT 43 + count(DISTINCT ticker) FROM feature_rows), NULL)
) checks(check_name, count_value, time_value)
