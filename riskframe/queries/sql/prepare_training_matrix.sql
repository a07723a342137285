SELECT * EXCLUDE (medians) REPLACE (
    dense_rank() OVER (ORDER BY coalesce(loan_id, 'None')) - 1 AS loan_id,
    dense_rank() OVER (ORDER BY coalesce(education, 'None')) - 1 AS education,
    dense_rank() OVER (ORDER BY coalesce(employment_type, 'None')) - 1 AS employment_type,
    dense_rank() OVER (ORDER BY coalesce(marital_status, 'None')) - 1 AS marital_status,
    dense_rank() OVER (ORDER BY coalesce(loan_purpose, 'None')) - 1 AS loan_purpose,
    coalesce(if(isnan(age), NULL, age), medians['age']) AS age,
    coalesce(if(isnan(income), NULL, income), medians['income']) AS income,
    coalesce(if(isnan(loan_amount), NULL, loan_amount), medians['loan_amount']) AS loan_amount,
    coalesce(if(isnan(credit_score), NULL, credit_score), medians['credit_score']) AS credit_score,
    coalesce(if(isnan(months_employed), NULL, months_employed), medians['months_employed']) AS months_employed,
    coalesce(if(isnan(num_credit_lines), NULL, num_credit_lines), medians['num_credit_lines']) AS num_credit_lines,
    coalesce(if(isnan(interest_rate), NULL, interest_rate), medians['interest_rate']) AS interest_rate,
    coalesce(if(isnan(loan_term), NULL, loan_term), medians['loan_term']) AS loan_term,
    coalesce(if(isnan(dti_ratio), NULL, dti_ratio), medians['dti_ratio']) AS dti_ratio
)
FROM (SELECT *, ${parts/training_medians} AS medians FROM ${split_features_target})
