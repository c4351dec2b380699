-- The numeric cells of a table "dataset". Two blank runs keep every variable present in both splits.
WITH runs AS (
    SELECT * FROM dataset UNION ALL BY NAME SELECT unnest(['train', 'test']) AS split
),
numbers AS (
    SELECT row_number() OVER () AS run, split,
        COLUMNS(* EXCLUDE (uid, filename, test_mode, vl1, vl2, vl3, anomalous, split))::DOUBLE
    FROM runs
)
SELECT * FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (run, split))))
