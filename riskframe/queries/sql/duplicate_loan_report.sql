SELECT
    loan_id, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT row(
        age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dti_ratio,
        education, employment_type, marital_status, has_mortgage, has_dependents, loan_purpose, has_cosigner
    )) AS n_versions,
    first(loan_amount ORDER BY id) AS first_amount, count(DISTINCT defaulted) = 2 AS label_conflict
FROM loan_applications
GROUP BY loan_id
HAVING count(*) > 1
