SELECT uid, sn, printf('SN%02d', sn) AS unit, split,
    row_number() OVER (PARTITION BY sn ORDER BY cumulated_throughput, uid) AS point_no,
    cumulated_throughput, thrust_mean, mfr_mean
FROM {run_dataset}
QUALIFY dense_rank() OVER (PARTITION BY split ORDER BY sn) <= 3
