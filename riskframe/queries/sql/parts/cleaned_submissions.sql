-- The enclosing query's table `submissions`, cleaned with the fill values of its `history` but not deduplicated.
SELECT * EXCLUDE (spelling) REPLACE (${parts/degree_by_substring} AS education)
FROM (
    SELECT s.* REPLACE (
        coalesce(s.months_employed, f.months_employed) AS months_employed,
        coalesce(s.interest_rate, f.interest_rate) AS interest_rate,
        coalesce(s.dti_ratio, f.dti_ratio) AS dti_ratio,
        coalesce(s.employment_type, f.employment_type) AS employment_type,
        coalesce(s.marital_status, f.marital_status) AS marital_status,
        coalesce(s.loan_purpose, f.loan_purpose) AS loan_purpose,
        CASE WHEN lower(coalesce(s.has_mortgage, f.has_mortgage)) = 'yes' THEN 1 ELSE 0 END AS has_mortgage,
        CASE WHEN lower(coalesce(s.has_dependents, f.has_dependents)) = 'yes' THEN 1 ELSE 0 END AS has_dependents,
        CASE WHEN lower(coalesce(s.has_cosigner, f.has_cosigner)) = 'yes' THEN 1 ELSE 0 END AS has_cosigner
    ), coalesce(s.education, f.education) AS spelling
    FROM submissions s
    JOIN ${parts/fills} f ON s.credit_score BETWEEN 300 AND 850
    WHERE age IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL AND credit_score IS NOT NULL
)
