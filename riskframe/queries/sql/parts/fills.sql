-- One row with the fill values of the enclosing query's table `history`.
WITH complete AS (
    SELECT * FROM history
    WHERE age IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL AND credit_score IS NOT NULL
)
SELECT
    median(months_employed) AS months_employed,
    list(months_employed ORDER BY months_employed NULLS LAST)[count(months_employed) // 2 + 1] AS upper_months_employed,
    avg(interest_rate) AS interest_rate,
    avg(dti_ratio) AS dti_ratio,
    (SELECT education AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS education,
    (SELECT employment_type AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS employment_type,
    (SELECT marital_status AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS marital_status,
    (SELECT has_mortgage AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS has_mortgage,
    (SELECT has_dependents AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS has_dependents,
    (SELECT loan_purpose AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS loan_purpose,
    (SELECT has_cosigner AS v FROM complete GROUP BY v ORDER BY count(v) DESC, v LIMIT 1) AS has_cosigner
FROM complete
