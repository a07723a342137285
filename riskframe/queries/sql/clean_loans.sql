WITH history AS (FROM loan_applications), submissions AS (FROM loan_applications)
SELECT * FROM ${parts/cleaned_submissions}
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY id) = 1
