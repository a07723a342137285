SELECT * FROM loan_applications QUALIFY id = min(id) OVER (PARTITION BY loan_id)
