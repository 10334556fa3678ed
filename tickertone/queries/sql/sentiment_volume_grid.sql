SELECT ticker, greatest(0, least(49, floor((sentiment + 1) * 25)))::INT AS sentiment_bin,
       (length(volume::VARCHAR) - 1)::INT AS volume_decade, count(*) AS post_rows
FROM post_archive WHERE sentiment IS NOT NULL AND volume > 0
GROUP BY ALL
