-- uses: predictions
SELECT DISTINCT model_scope, model_name, resampling, split_name, probability AS threshold,
       (sum(target_direction) OVER from_top)::BIGINT AS true_positives,
       (sum(1 - target_direction) OVER from_top)::BIGINT AS false_positives,
       true_positives / nullif(sum(target_direction) OVER candidate, 0) AS tpr,
       false_positives / nullif(sum(1 - target_direction) OVER candidate, 0) AS fpr
FROM predictions
WINDOW candidate AS (PARTITION BY model_scope, model_name, resampling, split_name),
       from_top AS (PARTITION BY model_scope, model_name, resampling, split_name ORDER BY probability DESC)
