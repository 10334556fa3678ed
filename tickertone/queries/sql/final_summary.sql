SELECT experiment_id, model_scope, model_name, resampling, w.f1 AS validation_f1,
       t.precision_up, t.recall_up, t.f1, t.roc_auc, t.pr_auc
FROM (
    SELECT * FROM experiment_results WHERE split_name = 'validation'
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, model_scope ORDER BY f1 DESC, pr_auc DESC NULLS LAST, result_id) = 1
) w
LEFT JOIN (
    SELECT * FROM experiment_results WHERE split_name = 'test'
    QUALIFY row_number() OVER (PARTITION BY experiment_id, model_scope, model_name, resampling ORDER BY result_id) = 1
) t USING (experiment_id, model_scope, model_name, resampling)
