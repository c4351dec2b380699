WITH firing AS (
    SELECT split, thrust, mfr FROM {clean_samples} JOIN {clean_metadata} USING (uid) WHERE ton = 1
    UNION ALL VALUES ('train', NULL, NULL), ('test', NULL, NULL)
),
scoped AS (
    SELECT unnest([split, 'all']) AS scope, name, value
    FROM firing UNPIVOT INCLUDE NULLS (value FOR name IN (thrust, mfr))
)
SELECT * RENAME (name AS signal) FROM {summary_of_values}
