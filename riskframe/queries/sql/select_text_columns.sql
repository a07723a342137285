SELECT id, loan_id, education, employment_type, marital_status, loan_purpose FROM ${clean_loans}
