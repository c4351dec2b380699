SELECT model_name, uid, pos, sn, thrust, prediction, residual
FROM {predictions_of_saved_models}
WHERE split = 'test'
