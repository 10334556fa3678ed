-- uses: baseline_next_close hybrid_labels
SELECT design, target_direction, count(ticker) AS row_count,
       count(ticker) / nullif(sum(count(ticker)) OVER (PARTITION BY design), 0) AS label_share
FROM (SELECT *, unnest([0, 1]) AS target_direction
      FROM (SELECT unnest(['post_level', 'intraday', 'overnight']) AS design))
LEFT JOIN (
    SELECT 'post_level' AS design, target_direction, ticker FROM baseline_next_close
    UNION ALL
    SELECT target_type, target_direction, ticker FROM hybrid_labels
) USING (design, target_direction)
GROUP BY design, target_direction
