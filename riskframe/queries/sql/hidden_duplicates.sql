SELECT
    id, loan_id, min(id) OVER alike AS first_id, count(*) OVER alike AS n_rows,
    count(DISTINCT [loan_id]) OVER alike AS n_loan_ids
FROM ${drop_critical_nulls}
WINDOW alike AS (
    PARTITION BY
        age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dti_ratio,
        education, employment_type, marital_status, has_mortgage, has_dependents, loan_purpose, has_cosigner
)
QUALIFY n_loan_ids > 1
