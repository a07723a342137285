SELECT count(*) AS n_rows, (SELECT max(ordinal) FROM ${parts/loan_columns}) AS n_columns FROM loan_applications
