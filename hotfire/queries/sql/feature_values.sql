-- The features in long form, with each feature's place in their order.
SELECT uid, pos, sn, split, thrust, feature, value,
    list_position(['ton', 'thrust_lag2', 'thrust_lag3', 'thrust_lag4', 'thrust_lag5', 'thrust_lag6',
        'thrust_lag7', 'thrust_lag8', 'thrust_lag9', 'thrust_lag10', 'ton_lag3', 'ton_lag5', 'mfr_lag1',
        'rolling_mean', 'rolling_std', 'pressure', 'on_time', 'pulses'], feature) AS place
FROM {lag_features} UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (uid, pos, sn, split, thrust))))
