SELECT variable_a AS variable,
    max(r) FILTER (variable_b = 'thrust_mean') AS r_thrust,
    max(r) FILTER (variable_b = 'mfr_mean') AS r_mfr,
    row_number() OVER (ORDER BY abs(r_thrust) DESC NULLS LAST, variable_a)::INT AS rank_no
FROM {correlations_of_dataset}
WHERE variable_a NOT IN ('thrust_mean', 'mfr_mean')
GROUP BY variable_a
