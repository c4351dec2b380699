WITH grouped AS (
    SELECT struct_pack(model_name, uid, sn, test_mode, test_pressure, cumulated_throughput) AS grp,
        thrust, residual
    FROM {score_saved_models} JOIN (SELECT DISTINCT * FROM run_metadata) USING (uid, sn)
)
SELECT * EXCLUDE (mean_residual) FROM {errors_of_groups}
