SELECT
    column_name, segment, count(*) AS n_loans, count(*) FILTER (defaulted = 1) AS n_defaults,
    avg(defaulted) AS default_rate, sum(loan_amount) AS total_amount,
    coalesce(sum(loan_amount) FILTER (defaulted = 1), 0) AS defaulted_amount
FROM (
    SELECT defaulted, loan_amount, education, employment_type, marital_status, loan_purpose, COLUMNS('^has_')::VARCHAR
    FROM ${clean_loans}
) UNPIVOT INCLUDE NULLS (segment FOR column_name IN (COLUMNS(* EXCLUDE (defaulted, loan_amount))))
GROUP BY ALL
