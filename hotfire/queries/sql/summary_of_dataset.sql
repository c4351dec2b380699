WITH scoped AS (SELECT unnest([split, 'all']) AS scope, name, value FROM {run_values})
SELECT * RENAME (name AS variable) FROM {summary_of_values}
