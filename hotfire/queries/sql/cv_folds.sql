SELECT uid, pos, (ntile(3) OVER (ORDER BY uid, pos) - 1)::INT AS fold FROM {lag_features} WHERE split = 'train'
