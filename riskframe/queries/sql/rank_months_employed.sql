SELECT id, months_employed, row_number() OVER (ORDER BY months_employed, id) AS row_no
FROM loan_applications
WHERE months_employed IS NOT NULL
