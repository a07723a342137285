WITH checks(rule_name, column_name, id, is_broken) AS (
    SELECT 'required', column_name, id, is_broken
    FROM (
        SELECT id, COLUMNS(['loan_id', 'age', 'income', 'loan_amount', 'credit_score']) IS NULL FROM loan_applications
    )
    UNPIVOT (is_broken FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'in_range', 'credit_score', id, credit_score NOT BETWEEN 300 AND 850 FROM loan_applications
    UNION ALL
    SELECT 'unique', 'loan_id', id, id > min(id) OVER (PARTITION BY loan_id) FROM loan_applications
    WHERE loan_id IS NOT NULL
    UNION ALL
    SELECT 'allowed', c.column_name, id, allowed_value IS NULL
    FROM ${parts/category_cells} c
    LEFT JOIN allowed_values a ON a.column_name = c.column_name AND allowed_value = spelling
    WHERE spelling IS NOT NULL
),
rules(rule_name, column_name) AS (
    SELECT 'required', unnest(['loan_id', 'age', 'income', 'loan_amount', 'credit_score'])
    UNION ALL VALUES ('in_range', 'credit_score'), ('unique', 'loan_id')
    UNION ALL SELECT 'allowed', column_name FROM ${parts/category_columns}
)
SELECT
    rule_name, column_name, count(is_broken) AS n_checked, count(*) FILTER (is_broken) AS n_violations,
    min(id) FILTER (is_broken) AS first_id
FROM rules LEFT JOIN checks USING (rule_name, column_name)
GROUP BY ALL
