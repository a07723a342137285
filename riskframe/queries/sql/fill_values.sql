WITH history AS (FROM loan_applications)
SELECT * FROM ${parts/fill_statistics}
