-- uses: clean_hourly market_calendar
SELECT h.*, market_date, is_market_hour FROM clean_hourly h JOIN market_calendar USING (ticker, ts)
