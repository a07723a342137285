SELECT unnest([
    'age', 'income', 'loan_amount', 'credit_score', 'months_employed',
    'num_credit_lines', 'interest_rate', 'loan_term', 'dti_ratio'
]) AS column_name
