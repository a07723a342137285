SELECT column_name, stddev_samp(if(isnan(value), NULL, value)) AS stddev_value
FROM ${parts/numeric_columns}
LEFT JOIN (FROM loan_book UNPIVOT (value FOR column_name IN (
    age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dti_ratio
))) USING (column_name)
GROUP BY column_name
