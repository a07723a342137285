SELECT * FROM (SELECT id, column_name, ${parts/title_cased} AS titled FROM ${parts/category_cells})
PIVOT (first(titled) FOR column_name IN ('education', 'employment_type', 'marital_status', 'loan_purpose'))
