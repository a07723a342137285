SELECT * FROM loan_applications
WHERE age IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL AND credit_score IS NOT NULL
