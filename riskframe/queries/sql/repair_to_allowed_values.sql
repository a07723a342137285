-- DuckDB's levenshtein counts bytes, so one edit is spelled out: a substitution, a deletion or an insertion at i.
WITH targets AS (SELECT *, lower(trim(allowed_value, ' ')) AS b FROM allowed_values),
cells AS (SELECT *, lower(trim(spelling, ' ')) AS a FROM ${parts/category_cells}),
nearest AS (
    SELECT column_name, a, first(allowed_value ORDER BY a <> b, allowed_value) AS repair
    FROM (SELECT DISTINCT column_name, a FROM cells) JOIN targets USING (column_name)
    WHERE a = b OR length(a) > 2 AND list_bool_or([
        a[:i - 1] = b[:i - 1] AND (a[i + 1:] = b[i + 1:] OR a[i + 1:] = b[i:] OR a[i:] = b[i + 1:])
        FOR i IN generate_series(1, length(b) + 1)
    ])
    GROUP BY ALL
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
    CAST(count(*) FILTER (repair <> spelling) AS INTEGER) AS n_changed,
    CAST(count(spelling) - count(repair) AS INTEGER) AS n_unmatched
FROM cells LEFT JOIN nearest USING (column_name, a)
GROUP BY id
