WITH cells AS (
    SELECT id, name, if(isnan(value), NULL, value) AS value
    FROM ${clean_loans} UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (id, loan_id, education, employment_type, marital_status, loan_purpose)))
    )
)
SELECT
    a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_rows,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name
GROUP BY ALL
