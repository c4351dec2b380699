SELECT 'overview' AS section, 'runs' AS item, statistic, value::DOUBLE AS value
FROM (
    SELECT count(*) AS total, count(*) FILTER (split = 'train') AS train,
        count(*) FILTER (split = 'test') AS test
    FROM dataset
) UNPIVOT (value FOR statistic IN (total, train, test))
UNION ALL
SELECT 'quality', 'runs', measure, n FROM {quality_of_dataset} WHERE measure NOT IN ('missing', 'total_rows')
UNION ALL
SELECT scope, variable, statistic, value
FROM (SELECT * REPLACE (n::DOUBLE AS n) FROM {summary_of_dataset} WHERE scope != 'all')
    UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE (scope, variable))))
UNION ALL
SELECT 'top_correlations', variable, unnest(['thrust_mean', 'mfr_mean']), unnest([r_thrust, r_mfr])
FROM {target_correlations_of_dataset}
WHERE rank_no <= 15
