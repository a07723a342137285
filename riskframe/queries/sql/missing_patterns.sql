WITH gaps AS (
    SELECT id, column_name FROM ${parts/number_cells} WHERE value IS NULL
    UNION ALL
    SELECT id, column_name FROM ${parts/category_cells} WHERE spelling IS NULL
),
patterns AS (
    SELECT id, string_agg(column_name, ',' ORDER BY ordinal) AS names, count(*) AS n
    FROM gaps JOIN ${parts/loan_columns} USING (column_name)
    GROUP BY id
)
SELECT
    coalesce(names, 'none') AS missing_columns, CAST(coalesce(n, 0) AS INTEGER) AS n_missing,
    count(*) AS n_rows, count(*) FILTER (defaulted = 1) AS n_defaults, avg(defaulted) AS default_rate
FROM loan_applications LEFT JOIN patterns USING (id)
GROUP BY ALL
