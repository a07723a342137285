SELECT unnest([
    'education', 'employment_type', 'marital_status', 'has_mortgage', 'has_dependents', 'loan_purpose', 'has_cosigner'
]) AS column_name
