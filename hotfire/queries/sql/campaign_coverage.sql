WITH runs AS (
    SELECT DISTINCT uid, sn, test_id, (SELECT count(*) FROM run_samples s WHERE s.uid = m.uid) AS n FROM run_metadata m
), units AS (
    SELECT sn FROM runs UNION SELECT unnest(range(1, 25))
), counted AS (
    SELECT sn, count(uid) AS n_listed, count(uid) FILTER (n > 0) AS n_recorded,
        coalesce(sum(n), 0)::BIGINT AS n_readings, coalesce(list(test_id) FILTER (n > 0), []) AS fired
    FROM units LEFT JOIN runs USING (sn)
    GROUP BY sn
)
SELECT sn, if(sn BETWEEN 1 AND 12, 'train', 'test') AS split, n_listed, n_recorded, n_readings,
    (112 - len(missing_tests))::INT AS n_done, missing_tests, len(missing_tests) = 0 AS complete
FROM (SELECT *, [step FOR step IN range(1, 113) IF NOT list_contains(fired, step)] AS missing_tests FROM counted)
