-- uses: final_summary
WITH results AS (
    SELECT 'final_results' AS export_name, * FROM experiment_results
    UNION ALL SELECT if(suffix(model_name, '_tuned'), 'tuned_comparison', 'base_comparison'), * FROM experiment_results
    UNION ALL SELECT 'final_summary', * FROM experiment_results
    SEMI JOIN final_summary USING (experiment_id, model_scope, model_name, resampling) WHERE split_name = 'test'
    QUALIFY result_id = min(result_id) OVER (PARTITION BY experiment_id, model_scope)
)
SELECT 'archive' AS export_name, row_number() OVER (ORDER BY ticker, ts, row_id) AS record_no, row_id AS source_id
FROM post_archive
UNION ALL SELECT 'features', row_number() OVER (ORDER BY ticker, ts, target_type, sample_id), sample_id
FROM feature_rows
UNION ALL SELECT export_name, row_number() OVER (
    PARTITION BY export_name ORDER BY experiment_id, model_scope, split_name, f1 DESC, result_id), result_id
FROM results
