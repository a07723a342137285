SELECT id, defaulted, column_name, if(isnan(value), NULL, value) AS value
FROM ${clean_loans} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dti_ratio
))
