SELECT result_id, experiment_id, model_scope,
       array_to_string(list_transform(string_split(model_name, '_'), lambda w: upper(w[1]) || w[2:]), ' ')
           || ' (' || resampling || ')' AS model_display,
       row_number() OVER (PARTITION BY experiment_id, model_scope ORDER BY r.f1 DESC, result_id)::INT AS f1_rank,
       round_even((COLUMNS('_up$|^f1$|_auc$')::VARCHAR::DECIMAL(24, 18) * 1000)::DOUBLE, 0) / 1000
FROM experiment_results r WHERE split_name = 'test'
