SELECT target_type, count(*) AS row_count, min(target_return) AS return_min,
       list(target_return ORDER BY target_return)[(count(*) + 1) // 4 + 1] AS return_p25,
       median(target_return) AS return_median,
       list(target_return ORDER BY target_return)[(3 * count(*) - 1) // 4 + 1] AS return_p75,
       max(target_return) AS return_max, min(target_horizon_hours) AS horizon_min,
       median(target_horizon_hours) AS horizon_median, max(target_horizon_hours) AS horizon_max
FROM feature_rows
GROUP BY target_type
