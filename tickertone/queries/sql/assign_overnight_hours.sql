-- uses: placed_hours daily_sessions
SELECT h.ticker, h.ts, s.open_ts AS target_ts, s.open_price AS target_price,
       reference_ts, reference_price, reference_volume
FROM placed_hours h JOIN daily_sessions s ON h.ticker = s.ticker AND h.ts > s.reference_ts AND h.ts < s.open_ts
