WITH repaired AS (
    SELECT *, (
        SELECT arg_min(replacement, rule_id) FROM spelling_rules r
        WHERE r.column_name = c.column_name AND contains(lower(spelling), lower(fragment))
    ) AS repair
    FROM ${parts/category_cells} c
)
SELECT
    id,
    max(coalesce(repair, spelling)) FILTER (column_name = 'education') AS education,
    max(coalesce(repair, spelling)) FILTER (column_name = 'employment_type') AS employment_type,
    max(coalesce(repair, spelling)) FILTER (column_name = 'marital_status') AS marital_status,
    max(coalesce(repair, spelling)) FILTER (column_name = 'has_mortgage') AS has_mortgage,
    max(coalesce(repair, spelling)) FILTER (column_name = 'has_dependents') AS has_dependents,
    max(coalesce(repair, spelling)) FILTER (column_name = 'loan_purpose') AS loan_purpose,
    max(coalesce(repair, spelling)) FILTER (column_name = 'has_cosigner') AS has_cosigner,
    CAST(count(*) FILTER (repair <> spelling) AS INTEGER) AS n_changed
FROM repaired
GROUP BY id
