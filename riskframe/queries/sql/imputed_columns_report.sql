SELECT column_name,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (NOT isnan(value)) AS n_values,
    median(value) FILTER (NOT isnan(value)) AS median_value,
    if(n_values > 0, n_null + n_nan, 0) AS n_filled
FROM ${clean_loans} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dti_ratio
))
GROUP BY column_name HAVING n_null + n_nan > 0
