WITH delivered AS {process_delivery}
SELECT *, 'delivery' AS origin FROM delivered
UNION ALL
SELECT *, 'archive' FROM {run_dataset} ANTI JOIN delivered USING (uid)
