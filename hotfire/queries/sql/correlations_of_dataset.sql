WITH cells AS MATERIALIZED {run_values},
pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (run)
)
SELECT variable_a, variable_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs
GROUP BY ALL
