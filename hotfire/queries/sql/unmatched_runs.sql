SELECT DISTINCT uid, 'no_samples' AS problem, filename, sn, 0::BIGINT AS n_rows
FROM run_metadata ANTI JOIN run_samples USING (uid)
UNION ALL
SELECT uid, 'no_metadata', NULL, NULL, count(*)
FROM run_samples ANTI JOIN run_metadata USING (uid)
GROUP BY uid
