-- uses: predictions
SELECT model_scope, model_name, resampling, split_name, count(*) AS row_count,
       coalesce(avg(up) FILTER (prediction = 1), 0) AS precision_up,
       coalesce(avg(prediction) FILTER (up = 1), 0) AS recall_up,
       coalesce(2 * precision_up * recall_up / nullif(precision_up + recall_up, 0), 0) AS f1,
       (sum(mid_rank * up) - sum(up) * (sum(up) + 1) / 2) / nullif(sum(up) * sum(1 - up), 0) AS roc_auc,
       avg(precision_here) FILTER (up = 1) AS pr_auc
FROM (
    SELECT *, target_direction AS up, (rank() OVER from_bottom + count(*) OVER from_bottom) / 2 AS mid_rank,
           avg(target_direction) OVER from_top AS precision_here
    FROM predictions
    WINDOW from_bottom AS (PARTITION BY model_scope, model_name, resampling, split_name ORDER BY probability),
           from_top AS (PARTITION BY model_scope, model_name, resampling, split_name ORDER BY probability DESC)
)
GROUP BY model_scope, model_name, resampling, split_name
