WITH binned AS (
    SELECT feature, place, count(*) OVER (PARTITION BY feature) AS n,
        32 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // n AS x,
        32 * (rank() OVER (PARTITION BY feature ORDER BY thrust) - 1) // n AS y
    FROM {feature_values}
    WHERE split = 'train'
),
shares AS (
    SELECT feature, place, count(*) / n AS p,
        sum(p) OVER (PARTITION BY feature, x) AS px, sum(p) OVER (PARTITION BY feature, y) AS py
    FROM binned
    GROUP BY feature, place, n, x, y
)
SELECT feature, greatest(0, sum(p * ln(p / (px * py)))) AS mutual_information,
    row_number() OVER (ORDER BY round(mutual_information, 12) DESC, place)::INT AS rank_no
FROM shares
GROUP BY feature, place
