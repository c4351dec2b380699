-- Expects a table "grouped" with the struct grp, the number of bins and value.
WITH ranges AS (
    SELECT grp, bins, avg(value) AS mean, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo, max(value) + margin AS hi
    FROM grouped
    GROUP BY grp, bins
),
counts AS (
    SELECT grp, least(floor((value - lo) * bins / (hi - lo)), bins - 1) AS bin_no, count(*) AS n
    FROM grouped JOIN ranges USING (grp, bins)
    GROUP BY ALL
)
SELECT unnest(grp), bin_no::INT AS bin_no, lo + (hi - lo) * bin_no / bins AS bin_low,
    lo + (hi - lo) * (bin_no + 1) / bins AS bin_high, coalesce(n, 0) AS n, mean
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges) LEFT JOIN counts USING (grp, bin_no)
