WITH ranked AS (
    SELECT *, CASE WHEN value IS NULL THEN 0 ELSE
        10 * (rank() OVER (same_column ORDER BY value NULLS LAST) - 1) // count(value) OVER same_column + 1
    END AS decile
    FROM ${parts/cleaned_number_cells}
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT
    column_name, CAST(decile AS INTEGER) AS decile, min(value) AS min_value, max(value) AS max_value,
    count(*) AS n_loans, count(*) FILTER (defaulted = 1) AS n_defaults, avg(defaulted) AS default_rate
FROM ranked
GROUP BY ALL
