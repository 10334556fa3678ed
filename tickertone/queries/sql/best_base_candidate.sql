SELECT experiment_id, model_scope, result_id, model_name, resampling, precision_up, recall_up, f1, roc_auc, pr_auc
FROM experiment_results WHERE split_name = 'validation' AND NOT ends_with(model_name, '_tuned')
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, model_scope ORDER BY f1 DESC, pr_auc DESC NULLS LAST, result_id) = 1
