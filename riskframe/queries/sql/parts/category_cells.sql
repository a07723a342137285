SELECT id, column_name, spelling
FROM loan_applications UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (
    education, employment_type, marital_status, has_mortgage, has_dependents, loan_purpose, has_cosigner
))
