SELECT 'missing' AS measure, column_name, n
FROM (SELECT count(*) - count(COLUMNS(*)) FROM dataset) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT measure, '*', n
FROM (
    SELECT count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dataset)) AS duplicate_rows,
        count(*) FILTER (thrust_mean < 0) AS negative_thrust, count(*) FILTER (mfr_mean < 0) AS negative_mfr
    FROM dataset
) UNPIVOT (n FOR measure IN (COLUMNS(*)))
