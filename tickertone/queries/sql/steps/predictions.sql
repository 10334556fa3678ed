SELECT model_scope, model_name, resampling, split_name, target_direction, probability,
       (probability > 0.5)::INT AS prediction
FROM holdout_scores WHERE probability IS NOT NULL
