WITH submissions_with_medians AS (SELECT *, ${parts/training_medians} AS medians FROM ${stream_clean_loans}),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY spelling) - 1 AS code
    FROM (
        SELECT DISTINCT column_name, coalesce(text, 'None') AS spelling FROM ${clean_loans}
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (education, employment_type, marital_status, loan_purpose))
    )
),
coded AS (
    SELECT id, map(list(column_name), list(coalesce(code, k, 0))) AS codes, count(*) - count(code) AS unseen
    FROM (
        SELECT id, column_name, coalesce(text, 'None') AS spelling FROM submissions_with_medians
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (education, employment_type, marital_status, loan_purpose))
    )
    LEFT JOIN codes USING (column_name, spelling)
    LEFT JOIN (SELECT column_name, count(*) AS k FROM codes GROUP BY ALL) USING (column_name)
    GROUP BY id
)
SELECT s.* EXCLUDE (loan_id, defaulted, medians) REPLACE (
    codes['education'] AS education,
    codes['employment_type'] AS employment_type,
    codes['marital_status'] AS marital_status,
    codes['loan_purpose'] AS loan_purpose,
    coalesce(if(isnan(age), NULL, age), medians['age']) AS age,
    coalesce(if(isnan(income), NULL, income), medians['income']) AS income,
    coalesce(if(isnan(loan_amount), NULL, loan_amount), medians['loan_amount']) AS loan_amount,
    coalesce(if(isnan(credit_score), NULL, credit_score), medians['credit_score']) AS credit_score,
    coalesce(if(isnan(months_employed), NULL, months_employed), medians['months_employed']) AS months_employed,
    coalesce(if(isnan(num_credit_lines), NULL, num_credit_lines), medians['num_credit_lines']) AS num_credit_lines,
    coalesce(if(isnan(interest_rate), NULL, interest_rate), medians['interest_rate']) AS interest_rate,
    coalesce(if(isnan(loan_term), NULL, loan_term), medians['loan_term']) AS loan_term,
    coalesce(if(isnan(dti_ratio), NULL, dti_ratio), medians['dti_ratio']) AS dti_ratio
), defaulted AS label, CAST(unseen AS INTEGER) AS n_unseen
FROM submissions_with_medians s JOIN coded USING (id)
