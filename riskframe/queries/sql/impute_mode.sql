WITH modes AS ${top_values}
SELECT
    id,
    coalesce(education, (SELECT spelling FROM modes WHERE column_name = 'education')) AS education,
    coalesce(employment_type, (SELECT spelling FROM modes WHERE column_name = 'employment_type')) AS employment_type,
    coalesce(marital_status, (SELECT spelling FROM modes WHERE column_name = 'marital_status')) AS marital_status,
    coalesce(has_mortgage, (SELECT spelling FROM modes WHERE column_name = 'has_mortgage')) AS has_mortgage,
    coalesce(has_dependents, (SELECT spelling FROM modes WHERE column_name = 'has_dependents')) AS has_dependents,
    coalesce(loan_purpose, (SELECT spelling FROM modes WHERE column_name = 'loan_purpose')) AS loan_purpose,
    coalesce(has_cosigner, (SELECT spelling FROM modes WHERE column_name = 'has_cosigner')) AS has_cosigner
FROM loan_applications
