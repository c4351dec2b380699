WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (uid, pos) FROM {lag_features})
    ON COLUMNS(* EXCLUDE (sn, split)) INTO NAME variable VALUE value
), pooled AS (
    SELECT units.sn, variable, value, split = 'train' AS is_train
    FROM (SELECT DISTINCT sn FROM cells WHERE split = 'test') units JOIN cells ON split = 'train' OR cells.sn = units.sn
), shares AS (
    SELECT *, count_if(is_train) OVER upto / count_if(is_train) OVER whole AS train_share,
        count_if(NOT is_train) OVER upto / count_if(NOT is_train) OVER whole AS unit_share,
        min(value) FILTER (is_train) OVER whole AS low, max(value) FILTER (is_train) OVER whole AS high
    FROM pooled
    WINDOW whole AS (PARTITION BY sn, variable), upto AS (PARTITION BY sn, variable ORDER BY value)
)
SELECT sn, variable, count(*) FILTER (NOT is_train) AS n_rows, count(*) FILTER (is_train) AS n_train,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above,
    (avg(value) FILTER (NOT is_train) - avg(value) FILTER (is_train))
        / if(min(low) < min(high), stddev_pop(value) FILTER (is_train), 1) AS mean_shift,
    max(abs(unit_share - train_share)) AS ks_distance
FROM shares
GROUP BY sn, variable
HAVING n_train > 0
