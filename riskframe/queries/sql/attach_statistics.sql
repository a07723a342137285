SELECT
    id, months_employed, interest_rate, dti_ratio,
    median(months_employed) OVER () AS median_months_employed,
    avg(interest_rate) OVER () AS mean_interest_rate,
    avg(dti_ratio) OVER () AS mean_dti_ratio
FROM loan_applications
