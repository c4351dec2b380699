WITH grouped AS (
    SELECT thrust, residual, struct_pack(model_name, phase := if(ton = 1,
        if(ton_lag5 = 1, 'firing', 'opening'), if(ton_lag5 = 1, 'closing', 'idle'))) AS grp
    FROM {predictions_of_saved_models}
    WHERE split = 'test'
)
SELECT * FROM {errors_of_groups}
