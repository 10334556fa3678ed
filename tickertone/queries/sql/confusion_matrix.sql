-- uses: predictions
SELECT model_scope, model_name, resampling, split_name, cell // 2 AS target_direction, cell % 2 AS prediction,
       count(*) FILTER (cell = 2 * p.target_direction + p.prediction) AS row_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM predictions) p
GROUP BY model_scope, model_name, resampling, split_name, cell
