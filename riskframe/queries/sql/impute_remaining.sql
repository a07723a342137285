SELECT * FROM (
    SELECT id, column_name, coalesce(value, median(value) OVER (PARTITION BY column_name)) AS filled
    FROM ${parts/number_cells}
) PIVOT (first(filled) FOR column_name IN (
    'age', 'income', 'loan_amount', 'credit_score', 'months_employed',
    'num_credit_lines', 'interest_rate', 'loan_term', 'dti_ratio'
))
