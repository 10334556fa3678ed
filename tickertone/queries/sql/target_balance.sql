SELECT target_type, if(target_direction = 1, 'Up', 'Down') AS direction, count(*) AS row_count
FROM feature_rows
GROUP BY ALL
