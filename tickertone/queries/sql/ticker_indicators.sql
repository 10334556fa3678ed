SELECT sample_id, (dense_rank() OVER (ORDER BY ticker) - 1)::INT AS ticker_index,
       'ticker_' || ticker[2:] AS indicator_name,
       (SELECT count(DISTINCT ticker)::INT FROM feature_rows) AS indicator_count,
       (target_type = 'overnight')::INT AS is_overnight, (target_type = 'intraday')::INT AS is_intraday
FROM feature_rows
