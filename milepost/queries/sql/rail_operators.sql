SELECT row_number() OVER (ORDER BY operator_name, operator_id) AS position, * EXCLUDE (operator_key)
FROM rail_dim_operator
