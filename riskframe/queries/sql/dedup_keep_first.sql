SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY id) = 1
