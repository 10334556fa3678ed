SELECT ticker, ts, timezone('America/New_York', timezone('UTC', ts)) AS market_ts,
       market_ts::DATE AS market_date, month(market_ts)::INT AS market_month,
       isodow(market_ts)::INT AS market_weekday, hour(market_ts)::INT AS market_hour,
       market_weekday <= 5 AND market_hour BETWEEN 9 AND 15 AS is_market_hour,
       sin(2 * pi() * market_hour / 24) AS signal_hour_sin, cos(2 * pi() * market_hour / 24) AS signal_hour_cos,
       sin(2 * pi() * market_weekday / 7) AS signal_weekday_sin,
       cos(2 * pi() * market_weekday / 7) AS signal_weekday_cos
FROM (SELECT DISTINCT ticker, ts FROM post_archive)
