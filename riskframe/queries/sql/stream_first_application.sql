SELECT
    loan_id, id, income, loan_amount, credit_score, defaulted, CAST(submitted_at AS DATE) AS submitted_on,
    count(DISTINCT id) OVER (PARTITION BY loan_id) AS n_submissions
FROM loan_feed
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY id) = 1
