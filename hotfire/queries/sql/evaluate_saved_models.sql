WITH grouped AS (SELECT {'model_name': model_name} AS grp, thrust, residual FROM {score_saved_models})
SELECT * EXCLUDE (mean_residual) FROM {errors_of_groups}
