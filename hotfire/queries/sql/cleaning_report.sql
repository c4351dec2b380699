WITH counts AS (
    SELECT 'metadata' AS source, count(*) AS rows_in, count(DISTINCT uid) AS rows_out,
        5 * count(*) - count(test_mode) - count(*) FILTER (isfinite(test_pressure))
            - count(*) FILTER (isfinite(cumulated_throughput)) - count(*) FILTER (isfinite(cumulated_on_time))
            - count(*) FILTER (isfinite(cumulated_pulses)) AS missing_handled,
        0 AS outliers
    FROM run_metadata
    UNION ALL
    SELECT 'samples', count(*),
        (SELECT count(*) FROM {clean_samples} SEMI JOIN run_metadata USING (uid)),
        4 * count(*) - count(time_s) - count(ton) - count(thrust) - count(mfr),
        (SELECT coalesce(sum(n_outliers), 0) FROM {iqr_outliers} SEMI JOIN run_metadata USING (uid))
    FROM {present_samples} SEMI JOIN run_metadata USING (uid)
)
SELECT source, rows_in, rows_out, rows_in - rows_out AS duplicates_removed, missing_handled,
    outliers::BIGINT AS outliers_detected
FROM counts
