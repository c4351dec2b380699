WITH grouped AS (
    SELECT {'anomalous': anomalous} AS grp, 30 AS bins, thrust_mean AS value
    FROM {run_dataset}
    WHERE thrust_mean IS NOT NULL
)
SELECT * EXCLUDE (mean) FROM {histogram_of_values}
