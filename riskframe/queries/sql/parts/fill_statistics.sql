-- Each fill statistic of the enclosing query's table `history`, as a row.
WITH complete AS (
    SELECT * FROM history
    WHERE age IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL AND credit_score IS NOT NULL
),
numbers AS (FROM complete UNPIVOT INCLUDE NULLS (value FOR column_name IN (months_employed, interest_rate, dti_ratio))),
spellings AS (
    SELECT column_name, value, count(value) AS n_values, count(*) - count(value) AS n_null
    FROM complete UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        education, employment_type, marital_status, has_mortgage, has_dependents, loan_purpose, has_cosigner
    ))
    GROUP BY ALL
),
wanted(column_name, statistic) AS (
    VALUES
        ('months_employed', 'median'), ('months_employed', 'upper_median'),
        ('interest_rate', 'mean'), ('dti_ratio', 'mean')
)
SELECT
    column_name,
    statistic,
    CASE statistic
        WHEN 'median' THEN median(value)
        WHEN 'upper_median' THEN list(value ORDER BY value NULLS LAST)[count(value) // 2 + 1]
        ELSE avg(value)
    END AS number_value,
    CAST(NULL AS VARCHAR) AS text_value,
    count(value) AS n_values,
    count(id) - count(value) AS n_null
FROM wanted LEFT JOIN numbers USING (column_name)
GROUP BY column_name, statistic
UNION ALL
SELECT
    column_name, 'mode', NULL, first(value ORDER BY n_values DESC, value),
    CAST(coalesce(sum(n_values), 0) AS BIGINT), CAST(coalesce(sum(n_null), 0) AS BIGINT)
FROM ${parts/category_columns} LEFT JOIN spellings USING (column_name)
GROUP BY column_name
