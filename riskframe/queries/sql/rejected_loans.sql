WITH gaps AS (
    SELECT id, loan_id, credit_score, nullif(concat_ws(
        ',',
        CASE WHEN age IS NULL THEN 'age' END,
        CASE WHEN income IS NULL THEN 'income' END,
        CASE WHEN loan_amount IS NULL THEN 'loan_amount' END,
        CASE WHEN credit_score IS NULL THEN 'credit_score' END
    ), '') AS missing_columns
    FROM loan_applications
)
SELECT g.id, g.loan_id, CASE
    WHEN missing_columns IS NOT NULL THEN 'missing_critical'
    WHEN g.credit_score NOT BETWEEN 300 AND 850 THEN 'score_out_of_range'
    ELSE 'duplicate'
END AS reason, missing_columns, kept.id AS kept_id
FROM gaps g LEFT JOIN ${clean_loans} kept ON g.loan_id IS NOT DISTINCT FROM kept.loan_id
WHERE g.id IS DISTINCT FROM kept.id
