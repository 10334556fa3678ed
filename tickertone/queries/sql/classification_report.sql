-- uses: predictions
WITH classes AS (
    SELECT model_scope, model_name, resampling, split_name, class::VARCHAR AS report_row,
           count(*) FILTER (target_direction = class AND prediction = class) AS hits,
           count(*) FILTER (target_direction = class) AS support,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest(list_distinct([target_direction, prediction])) AS class FROM predictions)
    GROUP BY model_scope, model_name, resampling, split_name, class
)
SELECT model_scope, model_name, resampling, split_name, report_row,
       p AS precision_score, r AS recall_score, f AS f1, support
FROM classes
UNION ALL
SELECT model_scope, model_name, resampling, split_name, unnest(['accuracy', 'macro avg', 'weighted avg']),
       unnest([sum(hits) / sum(support), avg(p), sum(p * support) / sum(support)]),
       unnest([sum(hits) / sum(support), avg(r), sum(r * support) / sum(support)]),
       unnest([sum(hits) / sum(support), avg(f), sum(f * support) / sum(support)]),
       sum(support)::BIGINT
FROM classes
GROUP BY model_scope, model_name, resampling, split_name
