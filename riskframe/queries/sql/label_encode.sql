SELECT
    id,
    dense_rank() OVER (ORDER BY coalesce(education, 'None')) - 1 AS education,
    dense_rank() OVER (ORDER BY coalesce(employment_type, 'None')) - 1 AS employment_type,
    dense_rank() OVER (ORDER BY coalesce(marital_status, 'None')) - 1 AS marital_status,
    dense_rank() OVER (ORDER BY coalesce(has_mortgage, 'None')) - 1 AS has_mortgage,
    dense_rank() OVER (ORDER BY coalesce(has_dependents, 'None')) - 1 AS has_dependents,
    dense_rank() OVER (ORDER BY coalesce(loan_purpose, 'None')) - 1 AS loan_purpose,
    dense_rank() OVER (ORDER BY coalesce(has_cosigner, 'None')) - 1 AS has_cosigner
FROM loan_applications
