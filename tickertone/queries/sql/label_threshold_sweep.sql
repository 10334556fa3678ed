-- uses: intraday_moves overnight_moves
SELECT target_type, threshold_bp,
       count(*) FILTER (target_return > threshold_bp / 10000) AS up_rows,
       count(*) FILTER (target_return < -threshold_bp / 10000) AS down_rows,
       count(target_return) - up_rows - down_rows AS neutral_rows,
       (up_rows + down_rows) / nullif(count(target_return), 0) AS kept_share
FROM (SELECT *, unnest([0, 5, 10, 20, 50]) AS threshold_bp
      FROM (SELECT unnest(['intraday', 'overnight']) AS target_type))
LEFT JOIN (SELECT * FROM intraday_moves UNION ALL SELECT * FROM overnight_moves) USING (target_type)
GROUP BY target_type, threshold_bp
