SELECT id, coalesce(months_employed, (
    SELECT list(months_employed ORDER BY months_employed NULLS LAST)[count(months_employed) // 2 + 1]
    FROM loan_applications
)) AS months_employed
FROM loan_applications
