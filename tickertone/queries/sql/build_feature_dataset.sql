-- uses: hybrid_labels history_features market_calendar
SELECT l.*, h.* EXCLUDE (ticker, ts),
       market_hour AS signal_hour, market_weekday AS signal_weekday, market_month AS signal_month,
       (target_type = 'overnight')::INT AS is_overnight, (target_type = 'intraday')::INT AS is_intraday,
       signal_hour_sin, signal_hour_cos, signal_weekday_sin, signal_weekday_cos,
       (dense_rank() OVER (ORDER BY l.ticker) - 1)::INT AS ticker_index
FROM hybrid_labels l
JOIN (SELECT ticker, ts, coalesce(COLUMNS(* EXCLUDE (ticker, ts)), 0) FROM history_features) h USING (ticker, ts)
JOIN market_calendar USING (ticker, ts)
