WITH cleaned AS ${clean_loans},
new_cells AS (
    SELECT id, column_name, new_text, NULL AS new_number
    FROM cleaned UNPIVOT (new_text FOR column_name IN (education, employment_type, marital_status, loan_purpose))
    UNION ALL
    SELECT id, column_name, NULL, new_number
    FROM cleaned UNPIVOT (new_number FOR column_name IN (
        months_employed, interest_rate, dti_ratio, has_mortgage, has_dependents, has_cosigner
    ))
)
SELECT id, column_name, CASE
    WHEN spelling IS NULL AND old_number IS NULL THEN 'filled'
    WHEN spelling <> new_text THEN 'repaired'
    WHEN column_name LIKE 'has%' AND lower(spelling) NOT IN ('yes', 'no') THEN 'forced_to_zero'
END AS action, spelling AS old_text, new_text, new_number
FROM new_cells
LEFT JOIN ${parts/category_cells} USING (id, column_name)
LEFT JOIN (
    FROM loan_applications UNPIVOT (old_number FOR column_name IN (months_employed, interest_rate, dti_ratio))
) USING (id, column_name)
WHERE action IS NOT NULL
