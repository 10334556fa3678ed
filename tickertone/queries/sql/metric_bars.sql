-- uses: metrics_table
SELECT result_id, experiment_id, model_scope, model_display, f1_rank,
       unnest(['f1', 'roc_auc', 'precision_up', 'recall_up']) AS metric,
       unnest([f1, roc_auc, precision_up, recall_up]) AS score
FROM metrics_table
