-- Expects a table "grouped" with the struct grp and value.
WITH boxes AS (
    SELECT grp, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, list(value ORDER BY value) AS members
    FROM grouped
    GROUP BY grp
),
whiskered AS (
    SELECT *, least(q1, list_min([v FOR v IN members IF v >= q1 - 1.5 * (q3 - q1)])) AS whisker_low,
        greatest(q3, list_max([v FOR v IN members IF v <= q3 + 1.5 * (q3 - q1)])) AS whisker_high
    FROM boxes
)
SELECT unnest(grp), * EXCLUDE (grp, members),
    [v FOR v IN members IF v < whisker_low OR v > whisker_high] AS fliers
FROM whiskered
