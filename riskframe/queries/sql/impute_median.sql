SELECT id, coalesce(months_employed, median(months_employed) OVER ()) AS months_employed FROM loan_applications
