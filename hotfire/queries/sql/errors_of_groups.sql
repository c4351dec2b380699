-- Expects a table "grouped" with the struct grp, thrust and residual.
SELECT unnest(grp), count(*) AS n_rows, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
    CASE WHEN n_rows < 2 THEN NULL
         WHEN min(thrust) = max(thrust) THEN if(mae = 0, 1, 0)
         ELSE 1 - avg(residual ** 2) / var_pop(thrust) END AS r2,
    avg(residual) AS mean_residual
FROM grouped
GROUP BY grp
