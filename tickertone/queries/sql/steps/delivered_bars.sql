SELECT '$' || symbol AS ticker, date_trunc('hour', local_start - to_minutes(utc_offset_minutes)) AS ts,
       bar_id, open_price, high_price, low_price, close_price, volume, local_start::DATE AS bar_date
FROM price_bars
