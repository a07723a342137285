SELECT
    id,
    coalesce(interest_rate, avg(interest_rate) OVER ()) AS interest_rate,
    coalesce(dti_ratio, avg(dti_ratio) OVER ()) AS dti_ratio
FROM loan_applications
