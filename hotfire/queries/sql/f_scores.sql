WITH related AS (
    SELECT feature, place, count(*) AS n,
        if(min(value) < max(value) AND min(thrust) < max(thrust), corr(value, thrust), NULL) AS r
    FROM {feature_values}
    WHERE split = 'train'
    GROUP BY ALL
    HAVING n >= 3
)
SELECT feature, r, if(r IS NULL, 0, r * r / nullif(1 - r * r, 0) * (n - 2)) AS f_score,
    row_number() OVER (ORDER BY f_score DESC NULLS FIRST, place)::INT AS rank_no
FROM related
