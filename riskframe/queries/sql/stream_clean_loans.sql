WITH history AS (FROM loan_applications),
submissions AS (SELECT DISTINCT * EXCLUDE (submitted_at, received_at, remarks) FROM loan_feed)
SELECT * FROM ${parts/cleaned_submissions}
