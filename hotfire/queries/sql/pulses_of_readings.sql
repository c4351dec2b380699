-- Expects a table "readings" with uid, pos and ton.
WITH islands AS (
    SELECT uid, pos, coalesce(ton = 1, false) AS is_on, lead(pos) OVER run AS next_pos,
        row_number() OVER run
            - row_number() OVER (PARTITION BY uid, coalesce(ton = 1, false) ORDER BY pos) AS island
    FROM readings
    WINDOW run AS (PARTITION BY uid ORDER BY pos)
)
SELECT uid, min(pos) AS start_pos, max(coalesce(next_pos, pos)) AS end_pos, count(*) AS n_rows,
    (end_pos - start_pos) / 100 AS duration_s, count(next_pos) = count(*) AS closed
FROM islands
WHERE is_on
GROUP BY uid, island
HAVING end_pos > start_pos
