WITH cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM loan_applications)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(name) AS n_rows,
    CAST(count(*) OVER () AS INTEGER) AS n_columns,
    count(name) - count(text) AS n_null,
    count(*) FILTER (text IN ('nan', '-nan') AND is_number) AS n_nan,
    (n_null + n_nan) / nullif(n_rows, 0) AS missing_share
FROM (SELECT column_name, column_name IN ${parts/numeric_columns} AS is_number FROM ${parts/loan_columns})
LEFT JOIN cells ON name = column_name
GROUP BY column_name
