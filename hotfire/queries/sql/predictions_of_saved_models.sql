WITH terms AS (
    SELECT model_name, uid, pos,
        sum(coefficient * (value - feature_mean) / if(feature_std = 0, 1, feature_std)) AS total
    FROM {feature_values} JOIN saved_models USING (feature)
    GROUP BY ALL
),
models AS (
    SELECT model_name, coalesce(min(coefficient) FILTER (feature = 'intercept'), 0) AS intercept
    FROM saved_models
    GROUP BY model_name
)
SELECT * EXCLUDE (intercept, total), intercept + coalesce(total, 0) AS prediction,
    thrust - prediction AS residual
FROM (SELECT * FROM models, {lagged_samples}) LEFT JOIN terms USING (model_name, uid, pos)
