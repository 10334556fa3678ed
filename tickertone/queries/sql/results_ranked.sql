SELECT *, row_number() OVER (PARTITION BY experiment_id, model_scope, split_name ORDER BY f1 DESC, result_id) AS f1_rank
FROM experiment_results
