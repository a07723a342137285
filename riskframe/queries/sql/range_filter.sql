SELECT * FROM loan_applications WHERE credit_score BETWEEN 300 AND 850
